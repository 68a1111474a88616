WITH counted AS (
    SELECT programme, decided, notified, authorised_exact
    FROM stored
    WHERE decided IS NOT NULL AND (date_de_notification IS NULL OR notified >= decided)
), calendar AS (
    SELECT generate_series(
        date_trunc('month', min(decided)), date_trunc('month', max(greatest(decided, notified))), INTERVAL 1 MONTH
    )
    FROM counted
), tested AS (
    SELECT *, decided <= month_end AND (notified IS NULL OR notified > month_end) AS pending
    FROM (SELECT *, last_day(unnest((FROM calendar))) AS month_end FROM counted)
)
SELECT
    programme,
    month_end,
    count(*) FILTER (pending) AS n_pending,
    coalesce(sum(authorised_exact) FILTER (pending), 0)::DOUBLE AS pending_amount,
    (month_end - min(decided) FILTER (pending))::INT AS oldest_days
FROM tested
GROUP BY programme, month_end
