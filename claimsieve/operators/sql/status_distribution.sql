SELECT claim_status, cnt,
       CAST(sum(cnt) OVER (ORDER BY claim_status NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_number
FROM (SELECT claim_status, count(*) AS cnt FROM claims_raw GROUP BY claim_status) s
