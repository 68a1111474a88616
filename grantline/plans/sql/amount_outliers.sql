WITH ranked AS (
    SELECT
        uuid,
        type_de_projet,
        type_etablissement,
        authorised_exact AS amount,
        count(*) OVER peers AS n_peers,
        row_number() OVER (peers ORDER BY authorised_exact) AS place
    FROM stored
    WHERE authorised_exact > 0
    WINDOW peers AS (PARTITION BY type_de_projet, type_etablissement)
), fenced AS (
    SELECT
        * EXCLUDE (place),
        max(if(place = ceil(n_peers / 4), amount, NULL)) OVER peers AS q1,
        max(if(place = ceil(3 * n_peers / 4), amount, NULL)) OVER peers AS q3
    FROM ranked
    WINDOW peers AS (PARTITION BY type_de_projet, type_etablissement)
)
SELECT * REPLACE (amount::DOUBLE AS amount, q1::DOUBLE AS q1, q3::DOUBLE AS q3)
FROM fenced
WHERE amount > q3 + 3 * (q3 - q1)
