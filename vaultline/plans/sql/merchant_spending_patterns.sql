WITH t AS (SELECT x.*, upper(trim(m.category)) AS cat, m.state AS mstate, c.customer_segment, CASE WHEN c.age BETWEEN 18 AND 24 THEN '18-24' WHEN c.age BETWEEN 25 AND 34 THEN '25-34' WHEN c.age BETWEEN 35 AND 44 THEN '35-44' WHEN c.age BETWEEN 45 AND 54 THEN '45-54' WHEN c.age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_group
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x JOIN (SELECT * FROM merchants WHERE merchant_id IS NOT NULL AND merchant_name IS NOT NULL) m ON x.merchant_id = m.merchant_id
           JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON x.customer_id = c.customer_id WHERE x.transaction_date >= TIMESTAMP '2015-06-30 23:59:59'),
g AS (SELECT CASE WHEN cat IN ('GROCERY', 'RESTAURANT', 'GAS STATION') THEN 'Essential Services' WHEN cat IN ('RETAIL', 'ONLINE SHOPPING') THEN 'Retail'
                  WHEN cat IN ('ENTERTAINMENT', 'TRAVEL') THEN 'Lifestyle' WHEN cat = 'HEALTHCARE' THEN 'Professional Services'
                  WHEN cat = 'UTILITIES' THEN 'Utilities & Services' ELSE 'Other' END AS category_group, cat AS category,
             CASE WHEN mstate IN ('CA','OR','WA','NV','AZ') THEN 'West' WHEN mstate IN ('TX','OK','NM','AR','LA') THEN 'South Central'
                  WHEN mstate IN ('FL','GA','SC','NC','VA','WV','KY','TN','AL','MS') THEN 'Southeast'
                  WHEN mstate IN ('IL','IN','OH','MI','WI','MN','IA','MO') THEN 'Midwest'
                  WHEN mstate IN ('NY','PA','NJ','CT','MA','RI','VT','NH','ME') THEN 'Northeast'
                  WHEN mstate IN ('MT','ID','WY','ND','SD','NE','KS') THEN 'Great Plains' ELSE 'Other' END AS region,
             customer_segment, age_group, count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
             count(DISTINCT merchant_id) AS unique_merchants, sum(abs(amount)) AS total_spend, avg(abs(amount)) AS avg_amount,
             count(*) * 1.0 / count(DISTINCT customer_id) AS transactions_per_customer,
             count(*) FILTER (WHERE is_recurring) * 100.0 / count(*) AS recurring_pct
      FROM t GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 50)
SELECT * FROM g ORDER BY total_spend DESC, category_group, category, region, customer_segment, age_group LIMIT 200
