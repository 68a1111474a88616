"""Actor centrality: PageRank on the bipartite actor-project graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.analytics.partners import get_actor_project_edges
from grantline.operators.evaluation import persisted
from grantline.operators.joins import lookup
from grantline.sources.folders import ScratchSpace, materialise

# To limit skew, the edges of an actor or project with a higher degree than this are sharded across tasks.
SHARD_LINKS = 100_000

_STEPS_PER_CHECKPOINT = 4


class _ScorePropagator:
    """Propagates scores along all edges from one side of the bipartite graph to the other.

    Edges are partitioned by source node once and persisted, so each iteration shuffles only the scores.
    """

    def __init__(
        self,
        edges: DataFrame,
        src_col: str,
        dst_col: str,
        *,
        sharded: bool,
        cleanup: ExitStack,
    ):
        self.keys = ["node", "shard"] if sharded else ["node"]
        weighted_edges = edges.selectExpr(
            f"{src_col}.number AS node",
            f"pmod(xxhash64({dst_col}.number), {src_col}.n_shards) AS shard",
            f"1D / {src_col}.degree AS part",
            f"{dst_col}.number AS taker",
            f"{dst_col}.n_shards AS n_shards",
        )
        self.routes = cleanup.enter_context(
            persisted(
                weighted_edges.repartition(*self.keys).sortWithinPartitions(*self.keys)
            )
        )

    def __call__(self, scores: DataFrame) -> DataFrame:
        shard_exprs = (
            ["explode(sequence(0, n_shards - 1)) AS shard"]
            if "shard" in self.keys
            else []
        )
        src_scores = scores.selectExpr("node", "score", *shard_exprs)
        return (
            self.routes.join(src_scores, self.keys)
            .groupBy(F.col("taker").alias("node"))
            .agg(
                F.expr("sum(score * part) AS score"),
                F.expr("max(n_shards) AS n_shards"),
            )
        )


def actor_influence(
    df: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    shard_links: int = SHARD_LINKS,
) -> DataFrame:
    """Compute each actor's PageRank score after ``steps`` iterations. Scores sum to 1.

    In each iteration, actors split their score evenly among their projects, and projects among their actors.
    Scores are kept as multiples of the uniform score and normalised once at the end.
    """
    with ExitStack() as cleanup:
        scratch = cleanup.enter_context(ScratchSpace())
        edges = scratch.store(get_actor_project_edges(df))

        def build_nodes(key: str, node_col: str) -> DataFrame:
            n_shards_expr = f"ceil(count / {shard_links:d}) AS n_shards"
            node_expr = f"struct(monotonically_increasing_id() AS number, count AS degree, {n_shards_expr}) AS {node_col}"
            return scratch.store(edges.groupBy(key).count().selectExpr(key, node_expr))

        actors = build_nodes("siren", "actor")
        projects = build_nodes("code_projet", "project")
        edges_with_nodes = lookup(
            lookup(edges, actors, ["siren"]), projects, ["code_projet"]
        )
        edges = scratch.store(edges_with_nodes.select("actor", "project"))
        has_hot_actor, has_hot_project = edges.selectExpr(
            "any(actor.n_shards > 1)", "any(project.n_shards > 1)"
        ).first()
        propagate_to_projects = _ScorePropagator(
            edges, "actor", "project", sharded=has_hot_actor, cleanup=cleanup
        )
        propagate_to_actors = _ScorePropagator(
            edges, "project", "actor", sharded=has_hot_project, cleanup=cleanup
        )

        scores = actors.selectExpr(
            "actor.number AS node", "actor.n_shards", "1D AS score"
        )
        for first_step in range(0, steps, _STEPS_PER_CHECKPOINT):
            previous_scores = scores
            for _ in range(min(_STEPS_PER_CHECKPOINT, steps - first_step)):
                scores = propagate_to_actors(propagate_to_projects(scores)).withColumn(
                    "score", F.col("score") * damping + (1 - damping)
                )
            scores = scratch.store(scores)
            scratch.release(previous_scores)

        normalised_score = F.col("score") / scores.agg(F.count("*")).scalar()
        scored_actors = actors.join(scores, F.col("actor.number") == F.col("node"))
        return materialise(
            scored_actors.select(
                "siren",
                F.col("actor.degree").alias("n_projects"),
                normalised_score.alias("score"),
            )
        )
