WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 23:59:59'),
th AS (SELECT * FROM (VALUES ('High', 0.8), ('Medium', 0.5), ('Low', 0.0)) v(score_band, threshold)),
c AS (SELECT score_band, threshold,
             count(*) FILTER (WHERE fraud_score >= threshold AND is_fraud) AS tp,
             count(*) FILTER (WHERE fraud_score >= threshold AND NOT is_fraud) AS fp,
             count(*) FILTER (WHERE NOT (fraud_score >= threshold) AND is_fraud) AS fn,
             count(*) FILTER (WHERE NOT (fraud_score >= threshold) AND NOT is_fraud) AS tn
      FROM th, t GROUP BY score_band, threshold),
r AS (SELECT *, tp * 100.0 / nullif(tp + fp, 0) AS precision_pct, tp * 100.0 / nullif(tp + fn, 0) AS recall_pct,
             tn * 100.0 / nullif(tn + fp, 0) AS specificity_pct, (tp + tn) * 100.0 / nullif(tp + fp + fn + tn, 0) AS accuracy_pct,
             fp * 100.0 / nullif(fp + tn, 0) AS fpr_pct FROM c)
SELECT score_band, threshold, tp, fp, fn, tn, precision_pct, recall_pct, specificity_pct,
       2 * precision_pct * recall_pct / nullif(precision_pct + recall_pct, 0) AS f1_pct, accuracy_pct, fpr_pct
FROM r
