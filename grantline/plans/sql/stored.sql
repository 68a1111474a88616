WITH cleaned AS (
    SELECT
        uuid,
        nullif(code_projet, '"NaN"') AS code_projet,
        nullif(libelle_projet, '"NaN"') AS libelle_projet,
        nullif(type_de_projet, '"NaN"') AS type_de_projet,
        nullif(action, '"NaN"') AS action,
        nullif(programme, '"NaN"') AS programme,
        nullif(volet, '"NaN"') AS volet,
        nullif(thematique, '"NaN"') AS thematique,
        nullif(appel_a_projet, '"NaN"') AS appel_a_projet,
        nullif(date_de_depot_dun_dossier_complet, '"NaN"') AS date_de_depot_dun_dossier_complet,
        nullif(date_de_decision_initiale_pm, '"NaN"') AS date_de_decision_initiale_pm,
        nullif(date_de_notification, '"NaN"') AS date_de_notification,
        nullif(description_courte, '"NaN"') AS description_courte,
        duree_du_projet_mois,
        nullif(acteur, '"NaN"') AS acteur,
        nullif(siret, '"NaN"') AS siret,
        nullif(siren, '"NaN"') AS siren,
        if(isfinite(montants_autorises_subventions), montants_autorises_subventions, NULL)
            AS montants_autorises_subventions,
        if(isfinite(montants_autorises_ar), montants_autorises_ar, NULL) AS montants_autorises_ar,
        if(isfinite(total_autorise), total_autorise, NULL) AS total_autorise,
        if(isfinite(total_autorise_avant_indus), total_autorise_avant_indus, NULL)
            AS total_autorise_avant_indus,
        if(isfinite(total_contractualise), total_contractualise, NULL) AS total_contractualise,
        if(isfinite(total_contractualise_avant_indus), total_contractualise_avant_indus, NULL)
            AS total_contractualise_avant_indus,
        if(isfinite(total_indus), total_indus, NULL) AS total_indus,
        nullif(type_etablissement, '"NaN"') AS type_etablissement,
        nullif(code_insee_etablissement, '"NaN"') AS code_insee_etablissement,
        nullif(libelle_commune_etablissement, '"NaN"') AS libelle_commune_etablissement,
        nullif(code_naf, '"NaN"') AS code_naf,
        if(isfinite(longitude_commune_etablissement), longitude_commune_etablissement, NULL)
            AS longitude_commune_etablissement,
        if(isfinite(latitude_commune_etablissement), latitude_commune_etablissement, NULL)
            AS latitude_commune_etablissement,
        nullif(code_departement, '"NaN"') AS code_departement,
        nullif(libelle_departement, '"NaN"') AS libelle_departement,
        code_region,
        nullif(libelle_region, '"NaN"') AS libelle_region,
        nullif(code_epci, '"NaN"') AS code_epci
    FROM fundings
)
SELECT
    *,
    cleaned AS whole_row,
    if(regexp_full_match(date_de_depot_dun_dossier_complet, '(19|20)\d\d-\d\d-\d\d'),
       try_cast(date_de_depot_dun_dossier_complet AS DATE), NULL) AS filed,
    if(regexp_full_match(date_de_decision_initiale_pm, '(19|20)\d\d-\d\d-\d\d'),
       try_cast(date_de_decision_initiale_pm AS DATE), NULL) AS decided,
    if(regexp_full_match(date_de_notification, '(19|20)\d\d-\d\d-\d\d'),
       try_cast(date_de_notification AS DATE), NULL) AS notified,
    coalesce(try_cast(total_autorise AS DECIMAL(38, 2)), 0) AS authorised_exact,
    coalesce(try_cast(total_contractualise AS DECIMAL(38, 2)), 0) AS contracted_exact,
    coalesce(try_cast(total_indus AS DECIMAL(38, 2)), 0) AS undue_exact,
    abs(longitude_commune_etablissement) <= 180 AND abs(latitude_commune_etablissement) <= 90
        AND NOT (longitude_commune_etablissement = 0 AND latitude_commune_etablissement = 0) AS located,
    regexp_replace(regexp_replace(
        replace(replace(replace(replace(lower(strip_accents(acteur)), 'œ', 'oe'), 'æ', 'ae'), 'ß', 'ss'), chr(160), ' '),
        '[^a-z0-9_ \t-\r]', '', 'g'), '[ \t-\r]+', '_', 'g') AS normal_name
FROM cleaned
