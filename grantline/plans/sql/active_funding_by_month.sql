SELECT
    libelle_region,
    (date_trunc('month', notified) + to_months(elapsed::INT))::DATE AS month_start,
    count(*) AS n_active_rows,
    count(DISTINCT code_projet) AS n_active_projects,
    coalesce(sum(total_contractualise / duree_du_projet_mois), 0) AS monthly_amount
FROM (
    SELECT *, unnest(range(duree_du_projet_mois)) AS elapsed
    FROM stored
    WHERE notified IS NOT NULL AND duree_du_projet_mois BETWEEN 1 AND 600
)
GROUP BY ALL
