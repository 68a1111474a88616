WITH months AS (
    SELECT
        milestone,
        year(reached)::INT AS year,
        month(reached)::INT AS month,
        count(*) AS n_rows,
        count(DISTINCT code_projet) AS n_projects,
        coalesce(sum(total_autorise), 0) AS authorised
    FROM (
        SELECT *, unnest(['filed', 'decided', 'notified']) AS milestone, unnest([filed, decided, notified]) AS reached
        FROM stored
    )
    GROUP BY ALL
)
SELECT
    *,
    if(year IS NULL, NULL, sum(authorised) OVER (PARTITION BY milestone ORDER BY year NULLS LAST, month)) AS cumulative
FROM months
