"""Reports on the stored table by territory, scheme, time, project and actor."""

from pyspark.sql import DataFrame, SparkSession

from grantline.analytics import actors, geography, projects, schemes, sketches, timeline
from grantline.sources.folders import resolve_output_folder
from grantline.sources.tables import read_table


def geo_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by department and region, with subtotals and shares."""
    return geography.geo_spread(read_table(spark, data_dir, "fundings"))


def territory_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report economic impact per commune group (EPCI): contracted amount, actors funded and rank."""
    return geography.territory_impact(read_table(spark, data_dir, "fundings"))


def funding_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding per map grid cell at three zoom levels."""
    return geography.map_grid(read_table(spark, data_dir, "fundings"))


def funding_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding within 25 km of each commune, regardless of administrative borders."""
    return geography.funding_within_radius(read_table(spark, data_dir, "fundings"))


def region_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's funding by theme with the national distribution."""
    return geography.region_specialisation(read_table(spark, data_dir, "fundings"))


def interregional_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collaboration between regions by their shared projects and those projects' funding."""
    return geography.interregional_links(read_table(spark, data_dir, "fundings"))


def sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by activity sector and project type, with shares."""
    return schemes.sector_share(read_table(spark, data_dir, "fundings"))


def programme_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funding over the scheme hierarchy, split into grants and repayable advances."""
    return schemes.programme_subtotals(read_table(spark, data_dir, "fundings"))


def performance_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contracting and undue rates for every combination of the dashboard's filters."""
    return schemes.performance_crosstab(read_table(spark, data_dir, "fundings"))


def time_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative funding by filing, decision and notification date."""
    return timeline.time_evolution(read_table(spark, data_dir, "fundings"))


def region_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year growth and the three-year mean of notified funding per region."""
    return timeline.region_yearly_growth(read_table(spark, data_dir, "fundings"))


def active_funding_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active projects and monthly commitment per region."""
    return timeline.active_funding_by_month(read_table(spark, data_dir, "fundings"))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funding that is decided but not yet notified, per programme and month end."""
    return timeline.pending_backlog(read_table(spark, data_dir, "fundings"))


def funding_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's quarterly funding trend four quarters ahead."""
    return timeline.trend_forecast(read_table(spark, data_dir, "fundings"))


def project_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per project: partners, amounts, contracting rate, undue rate and duration."""
    return projects.project_kpis(read_table(spark, data_dir, "fundings"))


def processing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure applications' time to decision and to notification, per call for projects."""
    return projects.processing_delays(read_table(spark, data_dir, "fundings"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag authorised amounts far above those of comparable projects and actors for audit."""
    return projects.amount_outliers(read_table(spark, data_dir, "fundings"))


def top_actors_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten actors by funding, with their share of the regional total."""
    return actors.top_actors_per_region(read_table(spark, data_dir, "fundings"))


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure funding concentration across actors, per theme and overall."""
    return actors.funding_concentration(read_table(spark, data_dir, "fundings"))


def actor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new actors per year and measure how often earlier cohorts are funded again."""
    return actors.actor_cohorts(read_table(spark, data_dir, "fundings"))


def actor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each beneficiary across all its name variants, sites and projects."""
    return actors.actor_portfolio(read_table(spark, data_dir, "fundings"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the authorised amount, per theme and overall."""
    return sketches.amount_quantiles(read_table(spark, data_dir, "fundings"))


def approx_distinct_by_territory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches per region and year, and use them to estimate distinct actors and projects at every level."""
    sketches_df = sketches.territory_sketches(read_table(spark, data_dir, "fundings"))
    return sketches.distinct_estimates(
        resolve_output_folder(spark, output_dir).publish(sketches_df)
    )
