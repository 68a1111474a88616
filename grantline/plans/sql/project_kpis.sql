SELECT
    code_projet,
    count(*) AS n_rows,
    count(DISTINCT siren) AS n_actors,
    count(DISTINCT libelle_region) AS n_regions,
    sum(authorised_exact)::DOUBLE AS authorised,
    sum(contracted_exact)::DOUBLE AS contracted,
    sum(undue_exact)::DOUBLE AS undue,
    contracted / nullif(authorised, 0) AS contract_rate,
    undue / nullif(authorised, 0) AS undue_rate,
    authorised / nullif(sum(total_autorise_avant_indus::DECIMAL(38, 2)), 0) AS authorised_kept,
    contracted / nullif(sum(total_contractualise_avant_indus::DECIMAL(38, 2)), 0) AS contracted_kept,
    avg(duree_du_projet_mois) FILTER (duree_du_projet_mois > 0) AS mean_months
FROM stored
WHERE code_projet IS NOT NULL
GROUP BY code_projet
