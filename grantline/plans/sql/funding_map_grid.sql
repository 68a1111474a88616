WITH placed AS (
    SELECT
        cells_per_degree,
        floor(longitude_commune_etablissement * cells_per_degree)::INT AS cell_x,
        floor(latitude_commune_etablissement * cells_per_degree)::INT AS cell_y,
        code_projet,
        total_autorise,
        libelle_commune_etablissement AS commune
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM stored WHERE located)
)
SELECT
    cells_per_degree,
    cell_x,
    cell_y,
    count(*) AS n_rows,
    count(DISTINCT code_projet) AS n_projects,
    coalesce(sum(total_autorise), 0) AS authorised,
    first(commune ORDER BY mentions DESC, commune) AS top_commune
FROM (SELECT *, count(commune) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, commune) AS mentions FROM placed)
GROUP BY ALL
