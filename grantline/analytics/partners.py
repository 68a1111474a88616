"""Graph analysis of actors that share projects.

The network is always represented as a bipartite actor-project graph. Projecting it to actor-actor edges
would be quadratic in the number of actors per project.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import safe_divide
from grantline.operators.communities import detect_communities
from grantline.operators.components import connected_components
from grantline.operators.joins import lookup
from grantline.sources.folders import materialise

# Approximate tile size for the salted self-join that pairs the actors common to two projects.
_ACTORS_PER_TILE = 1_000


def get_actor_project_edges(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (siren, code_projet) pairs."""
    return nullify_nan_markers(df, "siren", "code_projet").dropna().distinct()


def with_degrees(edges: DataFrame) -> DataFrame:
    """Add the actor's degree (``n_projects``) and the project's degree (``n_actors``) to each edge."""
    actor_degrees = edges.groupBy("siren").agg(F.count("*").alias("n_projects"))
    project_degrees = edges.groupBy("code_projet").agg(F.count("*").alias("n_actors"))
    return lookup(
        lookup(edges, actor_degrees, ["siren"]), project_degrees, ["code_projet"]
    )


def partner_networks(df: DataFrame) -> DataFrame:
    """Return each actor's network (connected component via shared projects), identified by its smallest siren."""
    edges = get_actor_project_edges(df)
    representatives = edges.groupBy("code_projet").agg(
        F.min("siren").alias("neighbour")
    )
    # Connect every actor to the smallest siren in each of its projects; that actor gets one self-loop per project.
    actor_edges = materialise(
        lookup(edges, representatives, ["code_projet"])
        .groupBy(F.col("siren").alias("node"), "neighbour")
        .count()
    )
    actors = materialise(
        actor_edges.groupBy("node")
        .agg(F.sum(F.expr("if(node = neighbour, count, 0)")).alias("n_led"))
        .join(connected_components(actor_edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    networks = actors.groupBy("component").agg(
        F.min("node").alias("network"),
        F.count("*").alias("n_actors"),
        F.sum("n_led").alias("n_projects"),
    )
    return lookup(actors, networks, ["component"]).selectExpr(
        "node AS siren", "network", "n_actors", "n_projects"
    )


def partner_communities(df: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each actor's community of closely cooperating actors, identified by its smallest siren.

    Projects are assigned to communities along with the actors. ``inside_share`` is the fraction of the actor's
    projects in its own community: near 1 for a core member, low for a bridge between communities.
    """
    edges = materialise(
        get_actor_project_edges(df).selectExpr(
            "'actor:' || siren AS node", "'project:' || code_projet AS neighbour"
        )
    )
    membership = detect_communities(edges, resolution)
    siren = F.when(
        F.col("node").startswith("actor:"), F.substr("node", F.lit(len("actor:") + 1))
    )
    community_sizes = membership.groupBy("component").agg(
        F.min(siren).alias("community"),
        F.count(siren).alias("n_actors"),
        F.count_if(siren.isNull()).alias("n_projects"),
    )
    actors = (
        edges.join(membership.toDF("neighbour", "of_project"), "neighbour")
        .transform(lookup, membership, ["node"])
        .groupBy(siren.alias("siren"), "component")
        .agg(F.expr("avg(int(component = of_project)) AS inside_share"))
    )
    return lookup(actors, community_sizes, ["component"]).select(
        "siren", "community", "n_actors", "n_projects", "inside_share"
    )


def repeat_partners(df: DataFrame, tile_actors: int = _ACTORS_PER_TILE) -> DataFrame:
    """Find pairs of actors that share at least two projects, with the Jaccard similarity of their portfolios.

    Such a pair and two of its shared projects form a 4-cycle. Each cycle is enumerated from its
    highest-degree node by visiting only lower-degree nodes (Chiba and Nishizeki, "Arboricity and subgraph
    listing algorithms", 1985). This avoids pairing all neighbours of a high-degree project or actor while
    still finding every pair.
    """
    edges = materialise(
        with_degrees(get_actor_project_edges(df))
        .filter("n_projects > 1 AND n_actors > 1")
        .selectExpr(
            "struct(n_projects AS degree, 1 AS side, siren AS name) AS actor",
            "struct(n_actors AS degree, 0 AS side, code_projet AS name) AS project",
        )
    )
    pairs_from_actors = _degree_ordered_wedges(edges, "actor", "project").selectExpr(
        "top AS one", "far AS other", "via AS project"
    )
    pairs_from_projects = _expand_actor_pairs(
        _degree_ordered_wedges(edges, "project", "actor"), tile_actors
    )
    is_ordered = F.col("one.name") < F.col("other.name")
    pairs = (
        pairs_from_actors.unionByName(pairs_from_projects)
        .groupBy(
            F.least("one.name", "other.name").alias("siren_a"),
            F.greatest("one.name", "other.name").alias("siren_b"),
            F.when(is_ordered, F.col("one.degree"))
            .otherwise(F.col("other.degree"))
            .alias("n_projects_a"),
            F.when(is_ordered, F.col("other.degree"))
            .otherwise(F.col("one.degree"))
            .alias("n_projects_b"),
        )
        .agg(F.count_distinct("project.name").alias("n_shared"))
    )
    overlap = safe_divide(
        "n_shared", F.expr("n_projects_a + n_projects_b - n_shared")
    ).alias("overlap")
    return pairs.filter("n_shared > 1").select(
        "siren_a", "siren_b", "n_shared", "n_projects_a", "n_projects_b", overlap
    )


def _degree_ordered_wedges(
    edges: DataFrame, endpoint_col: str, centre_col: str
) -> DataFrame:
    """Return the two-hop paths (``top``, ``via``, ``far``) in which ``top`` has the highest degree."""
    first_hop = edges.filter(F.col(endpoint_col) > F.col(centre_col)).selectExpr(
        f"{endpoint_col} AS top", f"{centre_col} AS via", f"{centre_col}.name"
    )
    second_hop = edges.selectExpr(f"{endpoint_col} AS far", f"{centre_col}.name")
    return first_hop.join(second_hop, "name").filter("far < top").drop("name")


def _expand_actor_pairs(wedges: DataFrame, tile_actors: int) -> DataFrame:
    """Expand wedges between projects into ``(one, other, project)`` rows. Every actor pair shares two or more projects."""
    project_keys = ["top", "far"]
    n_tiles = F.ceil(F.col("count") / tile_actors).alias("n_tiles")
    tile_counts = (
        wedges.groupBy(*project_keys)
        .count()
        .filter("count > 1")
        .select(*project_keys, n_tiles)
    )
    shared_actors = materialise(lookup(wedges, tile_counts, project_keys, "inner"))
    salted = shared_actors.selectExpr(
        *project_keys, "via AS one", "pmod(xxhash64(via.name), n_tiles) AS tile"
    )
    replicated = shared_actors.selectExpr(
        *project_keys, "via AS other", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    pairs = salted.join(replicated, [*project_keys, "tile"]).filter("one < other")
    return pairs.select(
        "one", "other", F.explode(F.array(*project_keys)).alias("project")
    )
