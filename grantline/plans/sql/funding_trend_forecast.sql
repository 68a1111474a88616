WITH funded AS (
    SELECT libelle_departement, year(notified) * 4 + quarter(notified) - 1 AS x, sum(total_autorise) AS amount
    FROM stored
    WHERE libelle_departement IS NOT NULL AND notified IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT libelle_departement, unnest((SELECT range(min(x), max(x)) FROM funded)) AS x
    FROM (SELECT DISTINCT libelle_departement FROM funded)
), fitted AS (
    SELECT
        libelle_departement,
        regr_slope(coalesce(amount, 0), x) AS slope,
        avg(x) AS mean_x,
        avg(coalesce(amount, 0)) AS mean_y,
        unnest(generate_series(max(x) + 1, max(x) + 4)) AS ahead
    FROM history
    LEFT JOIN funded USING (libelle_departement, x)
    GROUP BY libelle_departement
    HAVING count(*) >= 2
)
SELECT
    libelle_departement,
    make_date(ahead // 4, (ahead - ahead // 4 * 4) * 3 + 1, 1) AS quarter_start,
    slope,
    mean_y + slope * (ahead - mean_x) AS forecast
FROM fitted
