"""Community detection: find groups of nodes with more internal edges than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.components import compose_label_mappings, relabel_edges
from grantline.operators.joins import lookup
from grantline.operators.ordered import with_row_index
from grantline.sources.folders import ScratchSpace, materialise

# Early passes merge by density, which keeps hubs from absorbing every small group. Later passes use modularity gain.
_DENSITY_PASSES = 2


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.005
) -> DataFrame:
    """Map each node of the undirected edges ``(node, neighbour)`` to its community, as ``(node, component)``.

    In each pass every group selects its most strongly connected neighbour, groups are merged into the
    mutual pair that their selections lead to, and the graph is contracted (as in Bateni et al., "Affinity
    clustering", 2017). Iteration stops when modularity rises by less than ``min_gain``; a pass that lowers
    it is discarded. Communities are connected, and a higher ``resolution`` makes them smaller.
    """
    total_weight = 2 * edges.count()
    if not total_weight:
        return edges.selectExpr("node", "node AS component")
    with ScratchSpace() as scratch:
        nodes = edges.selectExpr("explode(array(node, neighbour)) AS node").distinct()
        node_ids = scratch.store(
            with_row_index(nodes, [F.col("node")], "component", scratch.store)
        )
        symmetric_edges_sql = (
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        graph = scratch.store(
            relabel_edges(edges, node_ids).selectExpr(
                symmetric_edges_sql, "1L AS weight"
            )
        )
        mappings, modularity, gain = [node_ids], -resolution, min_gain
        while gain >= min_gain:
            merge_targets = scratch.store(
                _choose_merge_targets(
                    graph, total_weight / resolution, len(mappings) <= _DENSITY_PASSES
                )
            )
            mapping = resolve_merge_roots(merge_targets, scratch)
            contracted = (
                relabel_edges(graph, mapping)
                .groupBy("node", "neighbour")
                .agg(F.sum("weight").alias("weight"))
            )
            graph, previous_graph = scratch.store(contracted), graph
            scratch.release(merge_targets, previous_graph)
            gain = _modularity(graph, total_weight, resolution) - modularity
            modularity += gain
            if gain >= 0:
                mappings.append(mapping)
        labelled = compose_label_mappings(mappings).join(
            node_ids.toDF("name", "component"), "component"
        )
        return materialise(labelled.selectExpr("node", "name AS component"))


def _choose_merge_targets(
    graph: DataFrame, scale: float, by_density: bool
) -> DataFrame:
    """Return each node's ``choice``: its top-scoring neighbour if merging would raise modularity, else itself."""
    volumes = graph.groupBy("node").agg(F.sum("weight").cast("double"))
    for endpoint in ("node", "neighbour"):
        graph = lookup(graph, volumes.toDF(endpoint, f"{endpoint}_volume"), [endpoint])
    weight = F.col("weight")
    expected_weight = F.col("node_volume") * F.col("neighbour_volume") / scale
    # The score and tie-breaker are symmetric in the endpoints, so the only possible cycles are mutual pairs.
    tie_breaker = F.xxhash64(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    )
    candidate = F.struct(
        weight / expected_weight if by_density else weight - expected_weight,
        tie_breaker,
        "neighbour",
    )
    best = F.max(
        F.when(
            (F.col("node") != F.col("neighbour")) & (weight > expected_weight),
            candidate,
        )
    )
    return graph.groupBy("node").agg(
        F.coalesce(best["neighbour"], "node").alias("choice")
    )


def resolve_merge_roots(merge_targets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each node with the mutual pair at the end of its chain of merge targets, using pointer doubling."""
    pointers = merge_targets.join(
        merge_targets.toDF("choice", "onward"), "choice"
    ).selectExpr(
        "node",
        "if(onward = node, least(node, choice), onward) AS here",
        "onward = node AS arrived",
    )
    n_unresolved = None
    while True:
        doubled = pointers.drop("arrived").join(
            pointers.toDF("here", "onward", "arrived"), "here"
        )
        pointers, previous_pointers = (
            scratch.store(doubled.selectExpr("node", "onward AS here", "arrived")),
            pointers,
        )
        scratch.release(previous_pointers)
        n_unresolved, n_previous = pointers.filter("NOT arrived").count(), n_unresolved
        # If an iteration resolves nothing, the remaining chains end in cycles. Those nodes keep their own labels.
        if n_unresolved in (0, n_previous):
            return pointers.selectExpr("node", "if(arrived, here, node) AS component")


def _modularity(graph: DataFrame, total_weight: int, resolution: float) -> float:
    """Compute Newman's modularity of a contracted graph in which each node is one community."""
    weight_fractions = graph.groupBy("node").agg(
        (F.expr("sum(if(node = neighbour, weight, 0))") / total_weight).alias("inside"),
        (F.sum("weight") / total_weight).alias("volume"),
    )
    return weight_fractions.agg(
        F.sum(F.col("inside") - resolution * F.col("volume") ** 2)
    ).first()[0]
