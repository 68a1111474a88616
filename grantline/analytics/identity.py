"""Entity resolution for organisations with inconsistent names and malformed identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.analytics.measures import n_rows
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.text import name_match_key
from grantline.operators.components import connected_components
from grantline.operators.evaluation import with_column_evaluated_once, spread
from grantline.operators.joins import lookup
from grantline.schema import COMMUNE_NAME
from grantline.sources.folders import materialise


def name_matches(df: DataFrame) -> DataFrame:
    """Find all pairs of normalised actor names in the same department with a Levenshtein distance of 1.

    Blocking avoids an all-pairs comparison. Each name's blocking keys are generated by substituting or
    inserting a wildcard at every position, so two names share a key if and only if they are one edit
    apart. A block therefore holds at most the alphabet size plus one names. Only hashes are shuffled,
    and candidate pairs are verified against the actual names.
    """
    rows = nullify_nan_markers(df, "code_departement", "acteur").dropna()
    raw_name_counts = rows.groupBy("code_departement", "acteur").count()
    names = materialise(
        with_column_evaluated_once(
            raw_name_counts, "name", name_match_key(F.col("acteur"))
        )
        .filter("name IS NOT NULL")
        .groupBy("code_departement", "name")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("id", F.xxhash64("code_departement", "name"))
    )
    # Normalised names are ASCII, so they can be sliced as binary without scanning for character offsets.
    positions = spread(names).selectExpr(
        "id",
        "code_departement",
        "binary(name) AS name",
        "explode(sequence(0, length(name))) AS kept",
    )
    wildcards = positions.withColumn("covered", F.explode(F.lit([0, 1]))).filter(
        "kept + covered <= length(name)"
    )
    blocking_keys = wildcards.selectExpr(
        "xxhash64(code_departement, substr(name, 1, kept), substr(name, kept + covered + 1)) AS key",
        "id",
    )
    # Force a sort-merge join: the planner estimates the exploded keys at the size of the names and could broadcast them.
    key_matches = blocking_keys.toDF("key", "id_a").join(
        blocking_keys.toDF("key", "id_b").hint("merge"), "key"
    )
    candidate_pairs = key_matches.filter("id_a != id_b").drop("key").distinct()

    def alias_names(suffix: str) -> DataFrame:
        return names.toDF(
            "code_departement", f"name_{suffix}", f"n_rows_{suffix}", f"id_{suffix}"
        )

    return (
        candidate_pairs.join(alias_names("a"), "id_a")
        .join(alias_names("b"), ["id_b", "code_departement"])
        .filter("name_a < name_b AND levenshtein(name_a, name_b, 1) = 1")
        .select("code_departement", "name_a", "name_b", "n_rows_a", "n_rows_b")
    )


def resolve_organisations(df: DataFrame) -> DataFrame:
    """Return each row's organisation, identified by its smallest uuid, and that organisation's row count.

    Rows belong to the same organisation if they are transitively connected by shared match keys: a
    well-formed siren, a well-formed siret, or a normalised name plus commune. The graph's nodes are match
    keys rather than rows, so an organisation with millions of rows still has only a few nodes.
    """
    rows = nullify_nan_markers(df, "uuid", "siren", "siret", "acteur", COMMUNE_NAME)
    # The three key types cannot collide: they have 9 digits, 14 digits, and an @ that no name contains.
    match_keys = F.array(
        F.when(F.col("siren").rlike(r"^[0-9]{9}\z"), F.col("siren")),
        F.when(F.col("siret").rlike(r"^[0-9]{14}\z"), F.col("siret")),
        F.concat(name_match_key(F.col("acteur")), F.lit("@"), COMMUNE_NAME),
    )
    fallback_key = F.concat(F.lit("#"), "uuid")
    keyed_rows = materialise(
        with_column_evaluated_once(rows, "clues", F.array_compact(match_keys)).select(
            "uuid",
            F.coalesce(F.get("clues", 0), fallback_key).alias("node"),
            F.slice("clues", 2, 2).alias("others"),
        )
    )
    components = connected_components(
        keyed_rows.select("node", F.explode("others").alias("neighbour")).distinct()
    )
    nodes = materialise(
        keyed_rows.groupBy("node")
        .agg(F.min("uuid").alias("first_uuid"), n_rows())
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    organisations = nodes.groupBy("component").agg(
        F.min("first_uuid").alias("organisation"), F.sum("n_rows").alias("n_rows")
    )
    membership = lookup(nodes.select("node", "component"), organisations, ["component"])
    return lookup(keyed_rows, membership, ["node"]).select(
        "uuid", "organisation", "n_rows"
    )
