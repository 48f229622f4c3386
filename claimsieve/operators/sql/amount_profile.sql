SELECT count(*) AS cnt,
  count(*) FILTER (WHERE paid_amount IS NOT NULL AND NOT regexp_full_match(paid_amount, '-?[0-9]+(\.[0-9]+)?')) AS invalid_paid_amount_rows,
  count(*) FILTER (WHERE amt < 0) AS negative_paid_amount_rows,
  count(*) FILTER (WHERE num < 0) AS negative_as_number_rows,
  min(paid_amount) AS min_paid_amount, max(paid_amount) AS max_paid_amount,
  min(amt) AS min_amount_value, max(amt) AS max_amount_value
FROM (SELECT paid_amount,
        CASE WHEN regexp_full_match(paid_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paid_amount AS DECIMAL(18,2)) END AS amt,
        CASE WHEN regexp_full_match(paid_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(paid_amount, E' \t\n\r\f\x0B') AS DOUBLE) END AS num
      FROM claims_raw) x
