WITH a AS (SELECT *, CASE WHEN current_balance < 0 THEN 'Negative' WHEN current_balance = 0 THEN 'Zero'
                          WHEN current_balance < 1000 THEN 'Low' WHEN current_balance < 10000 THEN 'Medium'
                          WHEN current_balance < 100000 THEN 'High' ELSE 'Very High' END AS balance_category
           FROM accounts WHERE account_id IS NOT NULL AND trim(account_status) = 'Active')
SELECT balance_category,
       CASE balance_category WHEN 'Negative' THEN 1 WHEN 'Zero' THEN 2 WHEN 'Low' THEN 3 WHEN 'Medium' THEN 4
            WHEN 'High' THEN 5 ELSE 6 END AS band_order,
       count(*) AS account_count, count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total,
       sum(current_balance) AS total_balance, avg(current_balance) AS avg_balance,
       min(current_balance) AS min_balance, max(current_balance) AS max_balance
FROM a GROUP BY balance_category
