WITH counted AS (
    SELECT siren, total_autorise, year(notified)::INT AS year, min(year) OVER (PARTITION BY siren) AS cohort_year
    FROM stored
    WHERE siren IS NOT NULL AND notified IS NOT NULL
)
SELECT
    cohort_year,
    year,
    count(DISTINCT siren) AS n_actors,
    cohort_size,
    n_actors / cohort_size AS return_rate,
    coalesce(sum(total_autorise), 0) AS authorised
FROM counted
JOIN (SELECT cohort_year, count(DISTINCT siren) AS cohort_size FROM counted GROUP BY ALL) USING (cohort_year)
GROUP BY cohort_year, year, cohort_size
