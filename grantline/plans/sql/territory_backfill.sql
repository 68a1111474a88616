WITH tallied AS (
    SELECT
        *,
        count(code_departement) OVER (PARTITION BY code_insee_etablissement, code_departement) AS n1,
        count(libelle_departement) OVER (PARTITION BY code_insee_etablissement, libelle_departement) AS n2,
        count(code_region) OVER (PARTITION BY code_insee_etablissement, code_region) AS n3,
        count(libelle_region) OVER (PARTITION BY code_insee_etablissement, libelle_region) AS n4,
        count(code_epci) OVER (PARTITION BY code_insee_etablissement, code_epci) AS n5
    FROM stored
), usual AS (
    SELECT
        code_insee_etablissement,
        first(code_departement ORDER BY n1 DESC, code_departement) AS code_departement,
        first(libelle_departement ORDER BY n2 DESC, libelle_departement) AS libelle_departement,
        first(code_region ORDER BY n3 DESC, code_region) AS code_region,
        first(libelle_region ORDER BY n4 DESC, libelle_region) AS libelle_region,
        first(code_epci ORDER BY n5 DESC, code_epci) AS code_epci
    FROM tallied
    GROUP BY code_insee_etablissement
)
SELECT
    uuid,
    code_insee_etablissement,
    coalesce(stored.code_departement, usual.code_departement) AS code_departement,
    coalesce(stored.libelle_departement, usual.libelle_departement) AS libelle_departement,
    coalesce(stored.code_region, usual.code_region) AS code_region,
    coalesce(stored.libelle_region, usual.libelle_region) AS libelle_region,
    coalesce(stored.code_epci, usual.code_epci) AS code_epci,
    (stored.code_departement IS NULL AND usual.code_departement IS NOT NULL)::INT
        + (stored.libelle_departement IS NULL AND usual.libelle_departement IS NOT NULL)::INT
        + (stored.code_region IS NULL AND usual.code_region IS NOT NULL)::INT
        + (stored.libelle_region IS NULL AND usual.libelle_region IS NOT NULL)::INT
        + (stored.code_epci IS NULL AND usual.code_epci IS NOT NULL)::INT AS n_filled
FROM stored
LEFT JOIN usual USING (code_insee_etablissement)
