WITH paid AS (
  SELECT account_id, CAST(transaction_date AS DATE) AS day, sum(amount) AS moved
  FROM (SELECT DISTINCT transaction_id, account_id, transaction_date, amount FROM bank_transactions
        WHERE account_id IS NOT NULL AND decline_reason IS NULL AND transaction_date <= TIMESTAMP '2025-06-30 23:59:59') GROUP BY ALL),
day AS (
  SELECT a.account_id, a.current_balance, CAST(unnest(generate_series(greatest(a.open_date, (SELECT date_trunc('month', min(transaction_date)) FROM bank_transactions)),
         DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM accounts a WHERE account_id IS NOT NULL AND open_date <= DATE '2025-06-30'),
balance AS (
  SELECT d.account_id, d.day, d.current_balance - coalesce(sum(p.moved) OVER (PARTITION BY d.account_id ORDER BY d.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
  FROM day d LEFT JOIN paid p USING (account_id, day))
SELECT account_id, strftime(day, '%Y-%m') AS year_month, CAST(count(*) AS INT) AS days, avg(CAST(balance AS DOUBLE)) AS average_balance,
       min(balance) AS lowest_balance, arg_max(balance, day) AS closing_balance
FROM balance GROUP BY ALL
