SELECT batch_id, count(*) AS row_cnt,
       count(*) FILTER (WHERE d IS NULL) AS invalid_service_date_rows,
       min(d) AS min_service_date, max(d) AS max_service_date
FROM (SELECT batch_id,
        CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END AS d
      FROM claims_raw) x
GROUP BY batch_id
