WITH funded AS (
    SELECT libelle_region, year(notified) AS year, sum(authorised_exact) AS amount
    FROM stored
    WHERE libelle_region IS NOT NULL AND notified IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT libelle_region, year::INT AS year, coalesce(amount, 0)::DOUBLE AS authorised
    FROM (SELECT libelle_region, unnest(generate_series(min(year), max(year))) AS year FROM funded GROUP BY 1)
    LEFT JOIN funded USING (libelle_region, year)
)
SELECT
    *,
    if(lag(authorised) OVER in_order > 0, authorised / lag(authorised) OVER in_order, NULL) AS growth_factor,
    avg(authorised) OVER (in_order ROWS 2 PRECEDING) AS mean_3y
FROM years
WINDOW in_order AS (PARTITION BY libelle_region ORDER BY year)
