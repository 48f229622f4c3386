SELECT batch_id, patient_id, service_date, icd10_code, paid_amount, count(*) AS dup_cnt
FROM claims_raw GROUP BY batch_id, patient_id, service_date, icd10_code, paid_amount HAVING count(*) > 1
