SELECT batch_id, count(*) AS count_records FROM claims_raw GROUP BY batch_id ORDER BY batch_id
