WITH cells AS (
    SELECT libelle_region, thematique, sum(total_autorise) AS amount
    FROM stored
    WHERE libelle_region IS NOT NULL AND thematique IS NOT NULL AND total_autorise > 0
    GROUP BY ALL
), regions AS (
    SELECT libelle_region, sum(amount) AS in_region FROM cells GROUP BY ALL
), themes AS (
    SELECT thematique, sum(amount) / sum(sum(amount)) OVER () AS national_share FROM cells GROUP BY thematique
)
SELECT
    libelle_region,
    thematique,
    coalesce(amount, 0) AS authorised,
    authorised / in_region AS region_share,
    national_share,
    region_share / national_share AS quotient
FROM (SELECT *, unnest((SELECT list(thematique) FROM themes)) AS thematique FROM regions)
JOIN themes USING (thematique)
LEFT JOIN cells USING (libelle_region, thematique)
