WITH m AS (SELECT *, upper(trim(category)) AS kind, date_part('year', age(DATE '2025-06-30', established_date)) AS years
           FROM merchants WHERE merchant_id IS NOT NULL AND merchant_name IS NOT NULL)
SELECT merchant_id, trim(merchant_name) AS merchant_name, kind AS category,
       CASE WHEN kind IN ('GROCERY', 'RESTAURANT', 'GAS STATION') THEN 'Essential Services' WHEN kind IN ('RETAIL', 'ONLINE SHOPPING') THEN 'Retail'
            WHEN kind IN ('ENTERTAINMENT', 'TRAVEL') THEN 'Lifestyle' WHEN kind IN ('HEALTHCARE', 'EDUCATION') THEN 'Professional Services'
            WHEN kind IN ('UTILITIES', 'INSURANCE') THEN 'Utilities & Services' ELSE 'Other' END AS category_group,
       CASE WHEN avg_transaction_amount < 50 THEN 'Low Value' WHEN avg_transaction_amount < 200 THEN 'Medium Value'
            WHEN avg_transaction_amount < 500 THEN 'High Value' ELSE 'Very High Value' END AS transaction_value_segment,
       CASE WHEN years < 2 THEN 'New' WHEN years < 5 THEN 'Growing' WHEN years < 10 THEN 'Established' ELSE 'Mature' END AS business_maturity,
       CASE WHEN mcc_code BETWEEN 1000 AND 1499 THEN 'Agricultural Services' WHEN mcc_code BETWEEN 1500 AND 2999 THEN 'Contracted Services'
            WHEN mcc_code BETWEEN 4000 AND 4799 THEN 'Transportation' WHEN mcc_code BETWEEN 4800 AND 4999 THEN 'Utilities'
            WHEN mcc_code BETWEEN 5000 AND 5599 THEN 'Retail Outlets' WHEN mcc_code BETWEEN 5600 AND 5699 THEN 'Clothing Stores'
            WHEN mcc_code BETWEEN 5700 AND 7299 THEN 'Miscellaneous Stores' WHEN mcc_code BETWEEN 7300 AND 7999 THEN 'Business Services'
            WHEN mcc_code BETWEEN 8000 AND 8999 THEN 'Professional Services' ELSE 'Other' END AS mcc_category
FROM m
