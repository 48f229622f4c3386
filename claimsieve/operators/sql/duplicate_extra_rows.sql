SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM claims_raw GROUP BY patient_id, service_date, icd10_code, paid_amount) g
