SELECT patient_id, service_date_dt AS service_date, icd10_code, paid_amount_amt AS paid_amount,
       count(DISTINCT batch_id) AS batch_count, count(*) AS row_count, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM typed_full GROUP BY patient_id, service_date_dt, icd10_code, paid_amount_amt
HAVING count(DISTINCT batch_id) >= 2
