SELECT upper(trim(report_type_code)) AS report_type_code, trim(regulator) AS regulator, count(*) AS report_count,
       count(actual_filing_date) AS filed_count, count(*) FILTER (WHERE actual_filing_date > due_date) AS late_count,
       count(*) FILTER (WHERE actual_filing_date > due_date) * 100.0 / nullif(count(actual_filing_date), 0) AS late_pct,
       avg(date_diff('day', due_date, actual_filing_date)) AS avg_days_from_due,
       avg(date_diff('day', filing_date, actual_filing_date)) AS avg_processing_days,
       count(*) FILTER (WHERE actual_filing_date IS NULL AND due_date < DATE '2025-06-30') AS overdue_count,
       count(*) FILTER (WHERE penalty_amount > 0) AS penalty_count, coalesce(sum(penalty_amount), 0) AS total_penalty
FROM regulatory_reports GROUP BY 1, 2
