WITH parts AS (
    SELECT
        code_projet,
        libelle_region AS region,
        coalesce(sum(total_autorise), 0) AS amount,
        count(*) OVER (PARTITION BY libelle_region) AS reach
    FROM stored
    WHERE code_projet IS NOT NULL AND libelle_region IS NOT NULL
    GROUP BY code_projet, libelle_region
)
SELECT
    a.region AS region_a,
    b.region AS region_b,
    count(*) AS n_shared,
    sum(a.amount) AS authorised_a,
    sum(b.amount) AS authorised_b,
    n_shared / (max(a.reach) + max(b.reach) - n_shared) AS overlap
FROM parts a
JOIN parts b ON a.code_projet = b.code_projet AND a.region < b.region
GROUP BY a.region, b.region
