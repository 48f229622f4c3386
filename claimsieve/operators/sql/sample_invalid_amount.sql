SELECT batch_id, CAST(sample_rank AS INTEGER) AS sample_rank, claim_id, patient_id, provider_id, paid_amount
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.batch_id ORDER BY loaded_at NULLS FIRST, claim_id NULLS FIRST, batch_id NULLS FIRST, source_file NULLS FIRST, patient_id NULLS FIRST, provider_id NULLS FIRST, member_id NULLS FIRST, service_date NULLS FIRST, icd10_code NULLS FIRST, cpt_code NULLS FIRST, paid_amount NULLS FIRST, claim_status NULLS FIRST) AS sample_rank
  FROM claims_raw c
  WHERE paid_amount IS NOT NULL AND NOT regexp_full_match(paid_amount, '-?[0-9]+(\.[0-9]+)?')
) s WHERE sample_rank <= 25
