SELECT
    report,
    nullif(label, '') AS label,
    count(*) AS n_rows,
    count(DISTINCT nullif(code_projet, '')) AS n_projects,
    sum(authorised_exact)::DOUBLE AS authorised,
    sum(contracted_exact)::DOUBLE AS contracted,
    sum(undue_exact)::DOUBLE AS undue,
    contracted / nullif(authorised, 0) AS contract_rate
FROM (
    SELECT
        *,
        unnest(['geography', 'sector', 'time', 'performance', 'territory']) AS report,
        unnest([libelle_region, thematique, year(notified)::VARCHAR, programme, code_epci]) AS label
    FROM stored
)
GROUP BY 1, 2
