SELECT batch_id, count(*) AS dated_rows, count(*) FILTER (WHERE lag < 0) AS service_after_load_rows,
  CAST(min(lag) FILTER (WHERE lag >= 0) AS INTEGER) AS min_lag_days,
  CAST(max(lag) FILTER (WHERE lag >= 0) AS INTEGER) AS max_lag_days,
  CAST(avg(lag) FILTER (WHERE lag >= 0) AS DOUBLE) AS avg_lag_days
FROM (SELECT batch_id, date_diff('day', service_date_dt, CAST(loaded_at AS DATE)) AS lag
      FROM typed_full WHERE service_date_dt IS NOT NULL) x
GROUP BY batch_id
