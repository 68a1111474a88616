SELECT
    appel_a_projet,
    stage,
    count(*) FILTER (delay < 0) AS n_reversed,
    count(*) FILTER (delay >= 0) AS n_delays,
    avg(delay) FILTER (delay >= 0) AS mean_days,
    quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_days,
    quantile_cont(delay, 0.9) FILTER (delay >= 0) AS p90_days,
    (max(delay) FILTER (delay >= 0))::INT AS max_days
FROM (
    SELECT *, unnest(['review', 'contracting']) AS stage, unnest([decided - filed, notified - decided]) AS delay
    FROM stored
)
WHERE delay IS NOT NULL
GROUP BY ALL
