WITH sums AS (
    SELECT
        if(regexp_matches(code_naf, '^[0-9][0-9]'), left(code_naf, 2), NULL) AS sector,
        type_de_projet,
        count(*) AS n_rows,
        count(DISTINCT siren) AS n_actors,
        sum(authorised_exact) AS amount
    FROM stored
    GROUP BY ALL
)
SELECT
    * EXCLUDE (amount),
    amount::DOUBLE AS authorised,
    authorised / nullif(sum(amount) OVER (PARTITION BY sector), 0) AS share_of_sector,
    authorised / nullif(sum(amount) OVER (), 0) AS share_of_total
FROM sums
