SELECT c.batch_id, count(*) FILTER (WHERE NOT (c.patient_id IS NULL OR trim(c.patient_id, ' ') = '') AND p.patient_id IS NULL) AS count_of_patient_id
FROM claims_raw c LEFT JOIN (SELECT DISTINCT patient_id FROM patients) p ON c.patient_id = p.patient_id
GROUP BY c.batch_id
