SELECT CAST(row_rank AS INTEGER) AS row_rank, batch_id, source_file, loaded_at, claim_id, patient_id, provider_id,
       member_id, service_date, icd10_code, cpt_code, paid_amount, claim_status
FROM (
  SELECT c.*, row_number() OVER (ORDER BY batch_id NULLS FIRST, loaded_at NULLS FIRST, claim_id NULLS FIRST,
    source_file NULLS FIRST, patient_id NULLS FIRST, provider_id NULLS FIRST, member_id NULLS FIRST,
    service_date NULLS FIRST, icd10_code NULLS FIRST, cpt_code NULLS FIRST, paid_amount NULLS FIRST,
    claim_status NULLS FIRST) AS row_rank
  FROM claims_raw c
) s WHERE row_rank <= 100
