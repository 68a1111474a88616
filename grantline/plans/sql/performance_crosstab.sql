SELECT
    grouping(thematique, type_de_projet, type_etablissement)::INT AS summed_over,
    thematique,
    type_de_projet,
    type_etablissement,
    count(*) AS n_rows,
    count(DISTINCT code_projet) AS n_projects,
    sum(authorised_exact)::DOUBLE AS authorised,
    sum(contracted_exact) / nullif(authorised, 0) AS contract_rate,
    sum(undue_exact) / nullif(authorised, 0) AS undue_rate,
    avg(duree_du_projet_mois) FILTER (duree_du_projet_mois > 0) AS mean_months
FROM stored
GROUP BY CUBE (thematique, type_de_projet, type_etablissement)
HAVING n_rows > 0
