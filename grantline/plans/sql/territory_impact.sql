SELECT
    code_epci,
    count(DISTINCT code_projet) AS n_projects,
    count(DISTINCT siren) AS n_actors,
    count(DISTINCT code_insee_etablissement) AS n_communes,
    sum(authorised_exact)::DOUBLE AS authorised,
    sum(contracted_exact)::DOUBLE AS contracted,
    sum(undue_exact)::DOUBLE AS undue,
    contracted / nullif(n_actors, 0) AS contracted_per_actor,
    rank() OVER (ORDER BY sum(contracted_exact) DESC) AS impact_rank
FROM stored
WHERE code_epci IS NOT NULL
GROUP BY code_epci
