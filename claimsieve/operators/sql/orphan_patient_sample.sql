SELECT batch_id, source_file, loaded_at, claim_id, patient_id, provider_id, member_id, service_date,
       icd10_code, cpt_code, paid_amount, claim_status, CAST(sample_rank AS INTEGER) AS sample_rank
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.batch_id ORDER BY loaded_at NULLS FIRST, claim_id NULLS FIRST, batch_id NULLS FIRST, source_file NULLS FIRST, patient_id NULLS FIRST, provider_id NULLS FIRST, member_id NULLS FIRST, service_date NULLS FIRST, icd10_code NULLS FIRST, cpt_code NULLS FIRST, paid_amount NULLS FIRST, claim_status NULLS FIRST) AS sample_rank
  FROM claims_raw c
  WHERE NOT (c.patient_id IS NULL OR trim(c.patient_id, ' ') = '')
    AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
) s WHERE sample_rank <= 10
