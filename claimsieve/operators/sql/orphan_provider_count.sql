SELECT c.batch_id, count(*) FILTER (WHERE NOT (c.provider_id IS NULL OR trim(c.provider_id, ' ') = '') AND p.provider_id IS NULL) AS count_of_providers
FROM claims_raw c LEFT JOIN (SELECT DISTINCT provider_id FROM providers) p ON c.provider_id = p.provider_id
GROUP BY c.batch_id
