"""Time series analytics on funding.

Rows are aggregated to calendar periods before any sort or explode. Valid dates span 200 years,
which bounds the size of every window and ``sequence`` here regardless of the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    n_projects,
    n_rows,
    notification_year,
    sum_amounts,
)
from grantline.functions.dates import to_month_index, month_start, parse_iso_date
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import add_up, plain_sum, safe_divide
from grantline.schema import (
    DATE_FIELDS,
    DECISION_DATE,
    DURATION,
    FILING_DATE,
    MAX_DURATION_MONTHS,
    NOTIFICATION_DATE,
)
from grantline.sources.folders import materialise

_MILESTONE_DATE_COLUMNS = {
    "filed": FILING_DATE,
    "decided": DECISION_DATE,
    "notified": NOTIFICATION_DATE,
}


def _explode_periods(start_col: str, end: Column | str) -> Column:
    """Generate one row per period in ``[start_col, end)``, or no rows if the range is empty."""
    start = F.col(start_col)
    end = F.col(end) if isinstance(end, str) else end
    return F.explode(F.when(start < end, F.sequence(start, end - 1)))


def time_evolution(df: DataFrame) -> DataFrame:
    """Compute monthly and cumulative funding by filing, decision and notification date; group undated rows separately."""
    milestone_dates = [
        parse_iso_date(col_name).alias(milestone)
        for milestone, col_name in _MILESTONE_DATE_COLUMNS.items()
    ]
    monthly_df = (
        nullify_nan_markers(df, *DATE_FIELDS, "code_projet", "total_autorise")
        .select("code_projet", "total_autorise", *milestone_dates)
        .unpivot(["code_projet", "total_autorise"], None, "milestone", "day")
        .groupBy(
            "milestone", F.year("day").alias("year"), F.month("day").alias("month")
        )
        .agg(n_rows(), n_projects(), *sum_amounts("authorised", add=plain_sum))
    )
    cumulative_window = Window.partitionBy("milestone").orderBy(
        F.col("year").asc_nulls_last(), "month"
    )
    return monthly_df.withColumn(
        "cumulative",
        F.when(F.col("year").isNotNull(), F.sum("authorised").over(cumulative_window)),
    )


def region_yearly_growth(df: DataFrame) -> DataFrame:
    """Compute funding, growth and a three-year moving average per region and notification year, zero-filling gaps."""
    yearly_df = (
        nullify_nan_markers(df, "libelle_region", NOTIFICATION_DATE, "total_autorise")
        .groupBy("libelle_region", notification_year())
        .agg(*sum_amounts("authorised"))
        .dropna()
    )
    region_window = Window.partitionBy("libelle_region").orderBy("year")
    gap_filled_df = (
        yearly_df.withColumn(
            "next_funded",
            F.coalesce(F.lead("year").over(region_window), F.col("year") + 1),
        )
        .withColumn("each", _explode_periods("year", "next_funded"))
        .selectExpr(
            "libelle_region",
            "each AS year",
            "if(each = year, authorised, NULL) AS authorised",
        )
    )
    amount = F.coalesce("authorised.euros", F.lit(0.0))
    previous_amount = F.lag(amount).over(region_window)
    three_year_window = region_window.rowsBetween(-2, Window.currentRow)
    trend_cols = {
        "authorised": amount,
        "growth_factor": F.when(
            previous_amount > 0, safe_divide(amount, previous_amount)
        ),
        "mean_3y": safe_divide(
            add_up("authorised", three_year_window)["euros"],
            F.count("*").over(three_year_window),
        ),
    }
    return gap_filled_df.withColumns(trend_cols)


def active_funding_by_month(df: DataFrame) -> DataFrame:
    """Count active rows and projects per region and month, prorating contracted amounts evenly over their duration.

    Input rows are never exploded by duration. Each project's intervals are trimmed to remove overlaps, so it
    is counted once per month. Identical intervals are then aggregated, and only the aggregates are exploded.
    """
    cleaned_df = nullify_nan_markers(
        df,
        "libelle_region",
        "code_projet",
        NOTIFICATION_DATE,
        DURATION,
        "total_contractualise",
    )
    periods_df = (
        cleaned_df.filter(F.col(DURATION).between(1, MAX_DURATION_MONTHS))
        .groupBy(
            "libelle_region",
            "code_projet",
            to_month_index(parse_iso_date(NOTIFICATION_DATE)).alias("first"),
            DURATION,
        )
        .agg(
            n_rows(),
            plain_sum(F.col("total_contractualise") / F.col(DURATION)).alias("amount"),
        )
        .filter("first IS NOT NULL")
        .withColumn("end", F.col("first") + F.col(DURATION))
    )
    project_window = Window.partitionBy("libelle_region", "code_projet").orderBy(
        "first", "end"
    )
    trimmed_start = F.greatest(
        "first",
        F.max("end").over(project_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    intervals_df = periods_df.withColumn("uncovered", trimmed_start).selectExpr(
        "libelle_region",
        "end",
        """stack(2,
            first, n_rows, 0, amount,
            uncovered, 0L, int(code_projet IS NOT NULL), 0D
        ) AS (first, n_active_rows, n_active_projects, monthly_amount)""",
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_active_rows", "n_active_projects", "monthly_amount")
    ]
    return (
        intervals_df.groupBy("libelle_region", "first", "end")
        .agg(*sum_exprs)
        .withColumn("month", _explode_periods("first", "end"))
        .groupBy("libelle_region", "month")
        .agg(*sum_exprs)
        .withColumn("month", month_start(F.col("month")))
        .withColumnRenamed("month", "month_start")
    )


def pending_backlog(df: DataFrame) -> DataFrame:
    """Compute funding decided but not yet notified, and the oldest pending row's age, per programme and month end.

    Rows with a null notification date are still pending. Rows whose notification date is invalid or precedes
    the decision date are excluded.
    """
    dated_df = nullify_nan_markers(
        df, "programme", DECISION_DATE, NOTIFICATION_DATE, "total_autorise"
    ).withColumns(
        {
            "decided": parse_iso_date(DECISION_DATE),
            "notified": parse_iso_date(NOTIFICATION_DATE),
        }
    )
    decision_month = to_month_index(F.col("decided"))
    notification_month = to_month_index(F.col("notified"))
    intervals_df = materialise(
        dated_df.filter(
            f"decided IS NOT NULL AND ({NOTIFICATION_DATE} IS NULL OR notified >= decided)"
        )
        .groupBy(
            "programme", decision_month.alias("first"), notification_month.alias("end")
        )
        .agg(n_rows(), *sum_amounts("authorised"), F.min("decided").alias("oldest"))
    )
    month_range = intervals_df.selectExpr(
        "struct(min(first) AS first, max(greatest(first, end)) + 1 AS end)"
    ).scalar()
    pending_df = intervals_df.withColumn("end", F.coalesce("end", month_range["end"]))
    date_spine_df = (
        intervals_df.select("programme")
        .distinct()
        .withColumns({"first": month_range["first"], "end": month_range["end"]})
    )
    month_end = F.last_day(month_start(F.col("month")))
    return (
        pending_df.unionByName(date_spine_df, allowMissingColumns=True)
        .withColumn("month", _explode_periods("first", "end"))
        .groupBy("programme", "month")
        .agg(
            month_end.alias("month_end"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_pending"),
            add_up("authorised")["euros"].alias("pending_amount"),
            F.datediff(month_end, F.min("oldest")).alias("oldest_days"),
        )
        .drop("month")
    )


def trend_forecast(df: DataFrame, quarters_ahead: int = 4) -> DataFrame:
    """Forecast each department's quarterly funding by extrapolating a least-squares linear trend.

    All departments are fitted on the same range: from the first quarter with a notification up to but
    excluding the last, which may be incomplete. Quarters without funding count as zero and add nothing
    to the closed-form sums, so no gap filling is needed.
    """
    quarter = (
        F.floor(to_month_index(parse_iso_date(NOTIFICATION_DATE)) / 3)
        .cast("int")
        .alias("quarter")
    )
    quarterly_df = materialise(
        nullify_nan_markers(
            df, "libelle_departement", NOTIFICATION_DATE, "total_autorise"
        )
        .groupBy("libelle_departement", quarter)
        .agg(*sum_amounts("authorised", add=plain_sum))
        .dropna()
    )
    quarter_range = quarterly_df.selectExpr(
        "struct(min(quarter) AS first, max(quarter) AS end)"
    ).scalar()
    n_quarters = (F.col("end") - F.col("first")).cast("double")
    centred_quarter = F.col("quarter") - (F.col("first") + F.col("end") - 1) / 2
    amount = F.when(F.col("quarter") < F.col("end"), F.col("authorised"))
    coefficients_df = (
        quarterly_df.withColumns(
            {"first": quarter_range["first"], "end": quarter_range["end"]}
        )
        .filter(n_quarters >= 2)
        .groupBy("libelle_departement", "first", "end")
        .agg(
            safe_divide(plain_sum(amount), n_quarters).alias("mean"),
            safe_divide(
                plain_sum(amount * centred_quarter), (n_quarters**3 - n_quarters) / 12
            ).alias("slope"),
        )
    )
    return coefficients_df.withColumn(
        "quarter", _explode_periods("end", F.col("end") + quarters_ahead)
    ).select(
        "libelle_departement",
        month_start(F.col("quarter") * 3).alias("quarter_start"),
        "slope",
        (F.col("mean") + F.col("slope") * centred_quarter).alias("forecast"),
    )
