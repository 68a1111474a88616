WITH typed AS (
    SELECT
        *,
        montants_autorises_subventions::DECIMAL(30, 2) AS grants,
        montants_autorises_ar::DECIMAL(30, 2) AS advances,
        total_autorise::DECIMAL(30, 2) AS authorised,
        total_autorise_avant_indus::DECIMAL(30, 2) AS authorised_at_first,
        total_contractualise::DECIMAL(30, 2) AS contracted,
        total_contractualise_avant_indus::DECIMAL(30, 2) AS contracted_at_first,
        total_indus::DECIMAL(30, 2) AS undue,
        regexp_full_match(siret, '[0-9]{14}') AS good_siret,
        regexp_full_match(siren, '[0-9]{9}') AS good_siren
    FROM stored
), tested AS (
    SELECT
        uuid,
        code_projet IS NULL OR acteur IS NULL AS no_identity,
        NOT good_siret AS siret,
        NOT good_siren AS siren,
        good_siret AND good_siren AND NOT starts_with(typed.siret, typed.siren) AS siret_siren,
        date_de_depot_dun_dossier_complet IS NOT NULL AND filed IS NULL
            OR date_de_decision_initiale_pm IS NOT NULL AND decided IS NULL
            OR date_de_notification IS NOT NULL AND notified IS NULL AS date,
        filed > decided OR decided > notified AS date_order,
        duree_du_projet_mois < 1 AS duration,
        least(grants, advances, authorised, authorised_at_first, contracted, contracted_at_first, undue) < 0 AS negative,
        grants + coalesce(advances, 0) <> authorised AS aid_sum,
        authorised + undue <> authorised_at_first OR contracted + undue <> contracted_at_first AS undue_sum,
        NOT located AS point
    FROM typed
)
SELECT uuid, rule
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (uuid)) INTO NAME rule VALUE broken)
WHERE broken
