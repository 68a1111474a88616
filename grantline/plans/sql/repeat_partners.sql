WITH links AS (
    SELECT siren, code_projet, count(*) OVER (PARTITION BY siren) AS n_projects
    FROM stored
    WHERE siren IS NOT NULL AND code_projet IS NOT NULL
    GROUP BY siren, code_projet
)
SELECT
    a.siren AS siren_a,
    b.siren AS siren_b,
    count(*) AS n_shared,
    a.n_projects AS n_projects_a,
    b.n_projects AS n_projects_b,
    n_shared / (a.n_projects + b.n_projects - n_shared) AS overlap
FROM links a
JOIN links b ON a.code_projet = b.code_projet AND a.siren < b.siren
GROUP BY a.siren, b.siren, a.n_projects, b.n_projects
HAVING n_shared >= 2
