WITH names AS (
    SELECT code_departement, trim(normal_name, '_') AS name, count(*) AS n_rows
    FROM stored
    WHERE trim(normal_name, '_') <> ''
    GROUP BY ALL
)
SELECT a.code_departement, a.name AS name_a, b.name AS name_b, a.n_rows AS n_rows_a, b.n_rows AS n_rows_b
FROM names a
JOIN names b ON a.code_departement = b.code_departement AND a.name < b.name
WHERE if(abs(length(a.name) - length(b.name)) <= 1, levenshtein(a.name, b.name) = 1, false)
