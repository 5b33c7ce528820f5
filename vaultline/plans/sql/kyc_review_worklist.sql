WITH latest AS (
  SELECT * FROM risk_assessments WHERE customer_id IS NOT NULL AND assessment_date <= DATE '2025-06-30'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY assessment_date DESC, assessment_id DESC) = 1)
SELECT customer_id, assessment_id, date_diff('day', next_review_date, DATE '2025-06-30') AS days_overdue,
       trim(kyc_status) AS kyc_status, date_diff('day', kyc_last_updated, DATE '2025-06-30') AS kyc_age_days,
       coalesce(trim(risk_rating) IN ('High', 'Critical'), false) OR coalesce(trim(credit_risk) IN ('High', 'Critical'), false)
         OR coalesce(trim(fraud_risk) IN ('High', 'Critical'), false) OR coalesce(trim(aml_risk) IN ('High', 'Critical'), false)
         OR coalesce(pep_flag, false) OR coalesce(sanctions_flag, false) AS high_risk
FROM latest
WHERE coalesce(next_review_date < DATE '2025-06-30', false)
   OR NOT coalesce(lower(trim(kyc_status)) IN ('verified', 'compliant'), false)
