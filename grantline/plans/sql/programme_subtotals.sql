WITH sums AS (
    SELECT
        [programme, action, volet, appel_a_projet][:depth] AS path,
        count(DISTINCT code_projet) AS n_projects,
        coalesce(sum(montants_autorises_subventions::DECIMAL(38, 2)), 0) AS grants,
        coalesce(sum(montants_autorises_ar::DECIMAL(38, 2)), 0) AS advances,
        sum(authorised_exact) AS authorised
    FROM (SELECT *, unnest(range(5)) AS depth FROM stored)
    GROUP BY ALL
)
SELECT
    len(own.path)::INT AS depth,
    own.path[1] AS programme,
    own.path[2] AS action,
    own.path[3] AS volet,
    own.path[4] AS appel_a_projet,
    own.n_projects,
    own.grants::DOUBLE AS grants,
    own.advances::DOUBLE AS advances,
    own.authorised::DOUBLE AS authorised,
    own.advances::DOUBLE / nullif(own.grants + own.advances, 0) AS advance_share,
    own.authorised::DOUBLE / nullif(parent.authorised, 0) AS share_of_parent
FROM sums own
LEFT JOIN sums parent ON len(own.path) = len(parent.path) + 1 AND own.path[:-2] IS NOT DISTINCT FROM parent.path
