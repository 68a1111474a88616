WITH points AS (
    SELECT
        code_insee_etablissement,
        longitude_commune_etablissement AS longitude,
        latitude_commune_etablissement AS latitude,
        count(*) AS n,
        coalesce(sum(total_autorise), 0) AS amount
    FROM stored
    WHERE located
    GROUP BY ALL
), communes AS (
    SELECT *, sum(amount) OVER (PARTITION BY code_insee_etablissement) AS own_authorised
    FROM points
    WHERE code_insee_etablissement IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_insee_etablissement ORDER BY n DESC, longitude, latitude) = 1
)
SELECT
    c.code_insee_etablissement,
    c.longitude,
    c.latitude,
    c.own_authorised,
    sum(p.n)::BIGINT AS nearby_rows,
    sum(p.amount) AS nearby_authorised
FROM communes c
JOIN points p ON p.latitude BETWEEN c.latitude - 1 AND c.latitude + 1
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin(radians(p.latitude - c.latitude) / 2) ** 2
    + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(p.longitude - c.longitude) / 2) ** 2
))) <= 25
GROUP BY ALL
