SELECT host_name, host_since, host_neighbourhood, count(DISTINCT host_id)::BIGINT AS host_ids, count(*)::BIGINT AS rows
FROM stage WHERE host_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT host_id) >= 2
