SELECT
    libelle_region,
    row_number() OVER (PARTITION BY libelle_region ORDER BY sum(authorised_exact) DESC, siren)::INT AS place,
    siren,
    first(acteur ORDER BY mentions DESC, acteur) AS actor_name,
    count(DISTINCT code_projet) AS n_projects,
    sum(authorised_exact)::DOUBLE AS authorised,
    authorised / nullif(sum(sum(authorised_exact)) OVER (PARTITION BY libelle_region), 0) AS region_share
FROM (SELECT *, count(acteur) OVER (PARTITION BY libelle_region, siren, acteur) AS mentions FROM stored)
WHERE libelle_region IS NOT NULL AND siren IS NOT NULL
GROUP BY libelle_region, siren
QUALIFY place <= 10
