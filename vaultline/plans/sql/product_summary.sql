SELECT count(*) AS total_products, count(*) FILTER (WHERE is_premium) AS premium_products,
       count(*) FILTER (WHERE upper(trim(category)) = 'DEPOSIT') AS deposit_products,
       count(*) FILTER (WHERE upper(trim(category)) = 'CREDIT') AS credit_products,
       count(*) FILTER (WHERE upper(trim(category)) = 'LOAN') AS loan_products,
       count(*) FILTER (WHERE upper(trim(category)) = 'INVESTMENT') AS investment_products,
       avg(interest_rate * 100) FILTER (WHERE interest_rate > 0) AS avg_interest_rate_pct,
       avg(monthly_fee) AS avg_monthly_fee
FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL
