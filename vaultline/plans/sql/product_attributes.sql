WITH p AS (SELECT *, upper(trim(category)) AS kind, trim(product_tier) AS tier FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
SELECT product_id, trim(product_name) AS product_name, kind AS category,
       CASE WHEN kind = 'DEPOSIT' THEN 'Banking' WHEN kind IN ('CREDIT', 'LOAN') THEN 'Lending' WHEN kind = 'INVESTMENT' THEN 'Wealth Management' ELSE 'Other' END AS product_line,
       CASE kind WHEN 'DEPOSIT' THEN if(monthly_fee = 0, 10, 20) WHEN 'CREDIT' THEN if(is_premium, 60, 40) WHEN 'LOAN' THEN 70 WHEN 'INVESTMENT' THEN 90 ELSE 50 END AS complexity_score,
       CASE tier WHEN 'Basic' THEN 'Mass Market' WHEN 'Standard' THEN 'Mass Market,Affluent' WHEN 'Premium' THEN 'Affluent,Premium' WHEN 'Business' THEN 'Business' ELSE 'All Segments' END AS target_segment,
       CASE kind WHEN 'DEPOSIT' THEN 'Low Risk' WHEN 'CREDIT' THEN if(interest_rate > 0.15, 'High Risk', 'Medium Risk') WHEN 'LOAN' THEN 'Medium Risk' WHEN 'INVESTMENT' THEN 'Variable Risk' ELSE 'Unknown' END AS risk_level,
       CASE WHEN monthly_fee > 0 THEN 'Fee-Based Revenue' WHEN interest_rate > 0.10 THEN 'Interest-Based Revenue' WHEN kind = 'DEPOSIT' THEN 'Deposits for Lending' ELSE 'Relationship Product' END AS revenue_model
FROM p
