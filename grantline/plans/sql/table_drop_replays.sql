SELECT min(uuid) AS uuid, count(*) AS n_copies, * EXCLUDE (uuid)
FROM (SELECT whole_row.* FROM stored)
GROUP BY ALL
