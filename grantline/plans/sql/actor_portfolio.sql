SELECT
    siren,
    first(normal_name ORDER BY mentions DESC, normal_name) AS name_key,
    count(DISTINCT acteur) AS n_spellings,
    count(DISTINCT siret) AS n_sites,
    count(DISTINCT code_projet) AS n_projects,
    sum(authorised_exact)::DOUBLE AS authorised,
    sum(undue_exact)::DOUBLE AS undue,
    first(thematique ORDER BY in_theme DESC, thematique) FILTER (thematique IS NOT NULL) AS main_theme,
    min(notified) AS first_notified,
    max(notified) AS last_notified
FROM (
    SELECT
        *,
        count(normal_name) OVER (PARTITION BY siren, normal_name) AS mentions,
        sum(authorised_exact) OVER (PARTITION BY siren, thematique) AS in_theme
    FROM stored
)
WHERE siren IS NOT NULL
GROUP BY siren
