SELECT
    ['department', 'region', NULL, 'total'][grouping(libelle_region, libelle_departement) + 1] AS level,
    libelle_region,
    libelle_departement,
    count(*) AS n_rows,
    count(DISTINCT code_projet) AS n_projects,
    coalesce(sum(total_autorise), 0) AS authorised,
    coalesce(sum(total_contractualise), 0) AS contracted,
    coalesce(sum(total_indus), 0) AS undue,
    authorised / nullif((SELECT sum(total_autorise) FROM stored), 0) AS share
FROM stored
GROUP BY ROLLUP (libelle_region, libelle_departement)
