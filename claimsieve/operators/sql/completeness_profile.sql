SELECT batch_id, count(*) AS total_rows,
  count(*) FILTER (WHERE patient_id IS NULL OR trim(patient_id, ' ') = '') AS missing_patient_id,
  count(*) FILTER (WHERE provider_id IS NULL OR trim(provider_id, ' ') = '') AS missing_provider_id,
  count(*) FILTER (WHERE member_id IS NULL OR trim(member_id, ' ') = '') AS missing_member_id,
  count(*) FILTER (WHERE icd10_code IS NULL OR trim(icd10_code, ' ') = '') AS missing_icd10
FROM claims_raw GROUP BY batch_id
