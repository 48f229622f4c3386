SELECT batch_id, source_file, loaded_at, claim_id, patient_id, provider_id, member_id, service_date_dt,
       icd10_code, cpt_code, paid_amount_amt, claim_status, service_date_raw, paid_amount_raw
FROM typed_full
