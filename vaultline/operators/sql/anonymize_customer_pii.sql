SELECT customer_id, CASE WHEN email IS NOT NULL THEN md5(lower(trim(email))) END AS email_hash,
       CASE WHEN phone IS NOT NULL THEN md5(regexp_replace(phone, '[^0-9]', '', 'g')) END AS phone_hash,
       CASE WHEN ssn IS NOT NULL THEN md5(regexp_replace(ssn, '[^0-9]', '', 'g')) END AS ssn_hash,
       CASE WHEN ssn IS NOT NULL THEN right(regexp_replace(ssn, '[^0-9]', '', 'g'), 4) END AS ssn_last4, city, state
FROM customers
