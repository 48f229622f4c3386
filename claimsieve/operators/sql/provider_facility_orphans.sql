SELECT p.provider_id, p.facility_id FROM providers p
WHERE p.facility_id IS NULL OR NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = p.facility_id)
