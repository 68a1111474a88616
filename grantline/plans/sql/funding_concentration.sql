WITH sums AS (
    SELECT if(grouping(thematique) = 1, 'total', 'theme') AS level, thematique, sum(authorised_exact)::DOUBLE AS x
    FROM stored
    WHERE siren IS NOT NULL
    GROUP BY siren, ROLLUP (thematique)
    HAVING x > 0
), ranked AS (
    SELECT *, row_number() OVER (whole ORDER BY x) AS i, count(*) OVER whole AS n
    FROM sums
    WINDOW whole AS (PARTITION BY level, thematique)
)
SELECT
    level,
    thematique,
    n AS n_actors,
    sum(x) AS authorised,
    sum((2 * i - n - 1) * x) / (n * authorised) AS gini,
    sum(x * x) / (authorised * authorised) AS herfindahl,
    sum(x) FILTER (i > n - ceil(n / 100)) / authorised AS top_percent_share
FROM ranked
GROUP BY level, thematique, n
