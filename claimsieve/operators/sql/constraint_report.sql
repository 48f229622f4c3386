SELECT 'facilities' AS table_name, 'facility_id' AS column_name, 'primary_key' AS constraint_kind,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT facility_id AS k, count(*) AS n FROM facilities GROUP BY 1) g
UNION ALL SELECT 'providers', 'provider_id', 'primary_key',
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT)
FROM (SELECT provider_id AS k, count(*) AS n FROM providers GROUP BY 1) g
UNION ALL SELECT 'patients', 'patient_id', 'primary_key',
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT)
FROM (SELECT patient_id AS k, count(*) AS n FROM patients GROUP BY 1) g
UNION ALL
SELECT table_name, column_name, constraint_kind, violations FROM (
  SELECT 'facilities' AS table_name, unnest([
    {'c': 'facility_id', 'k': 'not_null', 'v': count(*) FILTER (WHERE facility_id IS NULL)},
    {'c': 'facility_id', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(facility_id) > 20)},
    {'c': 'facility_name', 'k': 'not_null', 'v': count(*) FILTER (WHERE facility_name IS NULL)},
    {'c': 'facility_name', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(facility_name) > 100)},
    {'c': 'state_code', 'k': 'not_null', 'v': count(*) FILTER (WHERE state_code IS NULL)},
    {'c': 'state_code', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(state_code) > 2)}
  ]) AS x FROM facilities
  UNION ALL
  SELECT 'providers', unnest([
    {'c': 'provider_id', 'k': 'not_null', 'v': count(*) FILTER (WHERE provider_id IS NULL)},
    {'c': 'provider_id', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(provider_id) > 20)},
    {'c': 'npi', 'k': 'not_null', 'v': count(*) FILTER (WHERE npi IS NULL)},
    {'c': 'npi', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(npi) > 20)},
    {'c': 'provider_name', 'k': 'not_null', 'v': count(*) FILTER (WHERE provider_name IS NULL)},
    {'c': 'provider_name', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(provider_name) > 100)},
    {'c': 'specialty', 'k': 'not_null', 'v': count(*) FILTER (WHERE specialty IS NULL)},
    {'c': 'specialty', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(specialty) > 50)},
    {'c': 'facility_id', 'k': 'not_null', 'v': count(*) FILTER (WHERE facility_id IS NULL)},
    {'c': 'facility_id', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(facility_id) > 20)}
  ]) FROM providers
  UNION ALL
  SELECT 'patients', unnest([
    {'c': 'patient_id', 'k': 'not_null', 'v': count(*) FILTER (WHERE patient_id IS NULL)},
    {'c': 'patient_id', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(patient_id) > 20)},
    {'c': 'mrn', 'k': 'not_null', 'v': count(*) FILTER (WHERE mrn IS NULL)},
    {'c': 'mrn', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(mrn) > 20)},
    {'c': 'first_name', 'k': 'not_null', 'v': count(*) FILTER (WHERE first_name IS NULL)},
    {'c': 'first_name', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(first_name) > 50)},
    {'c': 'last_name', 'k': 'not_null', 'v': count(*) FILTER (WHERE last_name IS NULL)},
    {'c': 'last_name', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(last_name) > 50)},
    {'c': 'dob', 'k': 'not_null', 'v': count(*) FILTER (WHERE dob IS NULL)},
    {'c': 'gender', 'k': 'not_null', 'v': count(*) FILTER (WHERE gender IS NULL)},
    {'c': 'gender', 'k': 'allowed_values', 'v': count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'U'))},
    {'c': 'city', 'k': 'not_null', 'v': count(*) FILTER (WHERE city IS NULL)},
    {'c': 'city', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(city) > 60)},
    {'c': 'state_code', 'k': 'not_null', 'v': count(*) FILTER (WHERE state_code IS NULL)},
    {'c': 'state_code', 'k': 'max_length', 'v': count(*) FILTER (WHERE length(state_code) > 2)}
  ]) FROM patients
) u(table_name, x)
CROSS JOIN LATERAL (SELECT x.c AS column_name, x.k AS constraint_kind, CAST(x.v AS BIGINT) AS violations) y
