"""Entity resolution, graph analysis and machine learning jobs on the stored table."""

from pyspark.sql import DataFrame, SparkSession

from grantline.analytics import clusters, identity, influence, models, partners, topics
from grantline.sources.tables import read_table


def actor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: actor names in the same department that differ by a single typo."""
    return identity.name_matches(read_table(spark, data_dir, "fundings"))


def actor_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stored rows to organisations despite malformed identifiers and name variants."""
    return identity.resolve_organisations(read_table(spark, data_dir, "fundings"))


def repeat_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of actors that are funded together in more than one project."""
    return partners.repeat_partners(read_table(spark, data_dir, "fundings"))


def partner_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of actors linked by shared projects."""
    return partners.partner_networks(read_table(spark, data_dir, "fundings"))


def partner_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of closely cooperating actors in the partner graph."""
    return partners.partner_communities(read_table(spark, data_dir, "fundings"))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's centrality in the graph of shared projects."""
    return influence.actor_influence(read_table(spark, data_dir, "fundings"))


def theme_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the theme of recent or unlabelled projects from their title and description."""
    return models.classify_themes(read_table(spark, data_dir, "fundings"))


def amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the authorised amount of each recent application from its project and actor features."""
    return models.predict_amounts(read_table(spark, data_dir, "fundings"))


def undue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent funding's risk of ending with an undue amount, to prioritise audits."""
    return models.score_undue_risk(read_table(spark, data_dir, "fundings"))


def territory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes into six clusters by their mix of funded themes."""
    return clusters.cluster_communes(read_table(spark, data_dir, "fundings"))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from project descriptions, with their funding and overlap with the themes."""
    return topics.description_topics(read_table(spark, data_dir, "fundings"))
