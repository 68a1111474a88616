SELECT
    nullif(libelle_region, '') AS libelle_region,
    year(notified)::INT AS year,
    count(*) AS n_rows,
    coalesce(sum(total_autorise), 0) AS authorised,
    coalesce(sum(length(description_courte)), 0)::BIGINT AS description_chars
FROM stored
GROUP BY 1, 2
