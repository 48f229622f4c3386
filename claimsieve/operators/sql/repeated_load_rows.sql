SELECT batch_id, source_file, count(*) AS distinct_repeated, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT batch_id, source_file, count(*) AS n FROM claims_raw
      GROUP BY batch_id, source_file, loaded_at, claim_id, patient_id, provider_id, member_id, service_date,
               icd10_code, cpt_code, paid_amount, claim_status HAVING count(*) > 1) g
GROUP BY batch_id, source_file
