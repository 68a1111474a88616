SELECT
    uuid,
    CASE
        WHEN uuid IS NULL THEN 'null'
        WHEN NOT regexp_full_match(uuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'malformed'
        WHEN count(*) > 1 THEN 'repeated'
    END AS problem,
    count(*) - count(write_id) AS n_stored,
    count(write_id) AS n_writes
FROM (SELECT uuid, NULL AS write_id FROM fundings UNION ALL SELECT DISTINCT uuid, write_id FROM funding_writes)
GROUP BY uuid
HAVING problem IS NOT NULL
