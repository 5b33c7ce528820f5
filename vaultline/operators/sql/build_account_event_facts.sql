WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(trim(new_value), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(new_value) AS DECIMAL(38,10)) END AS after_value,
         CASE WHEN regexp_full_match(trim(old_value), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(old_value) AS DECIMAL(38,10)) END AS before_value
  FROM account_events WHERE account_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT event_id, account_id, customer_id, event_date, trim(event_type) AS event_type, CAST(after_value - before_value AS DECIMAL(18,4)) AS value_change,
       CAST(coalesce(is_reversible, false) AS INT) AS reversible_flag, CAST(coalesce(requires_approval, false) AS INT) AS requires_approval_flag,
       CAST(coalesce(approval_status = 'Approved', false) AS INT) AS approved_flag,
       CAST(coalesce(approval_status = 'Pending', false) AS INT) AS pending_flag,
       CAST(coalesce(approval_status = 'Rejected', false) AS INT) AS rejected_flag
FROM e
