SELECT (SELECT count(*) FROM facilities) AS facilities_cnt, (SELECT count(*) FROM providers) AS providers_cnt,
       (SELECT count(*) FROM patients) AS patients_cnt, (SELECT count(*) FROM claims_raw) AS claims_raw_cnt
