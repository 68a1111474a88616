"""Fixity audit of WARC archive replicas using Merkle trees.

Building a tree scans a replica once. Trees are persisted and compared without reading the archives: equal roots
mean identical replicas; otherwise only the differing branches are traversed, down to record level.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.warc import read_warc
from grantline.sources.folders import (
    Folder,
    ScratchSpace,
    materialise,
    resolve_output_folder,
)

# Parent key expression for each tree level, from the leaves up. Records are grouped into 256 KiB offset ranges,
# then 64 MiB ranges, then files. Files are hashed by name into 4,096 buckets (the "shelf" level).
_PARENT_KEY_EXPRS = {
    "record": "concat(shiftright(offset, 18), ' ', file)",
    "range": "concat(shiftright(offset, 26), ' ', file)",
    "wide_range": "file",
    "file": "left(sha2(file, 256), 3)",
    "shelf": "''",
    "root": "''",
}


class MerkleTree:
    """A persisted Merkle tree with one table per level. Each node has a key, a ``parent`` and a ``digest``."""

    def __init__(self, spark: SparkSession, tree_dir: str):
        self._folder = Folder(spark, tree_dir).current_version()

    def level(self, name: str) -> DataFrame:
        """Read the nodes of the given level."""
        return self._folder.spark.read.parquet((self._folder / name).path)

    def root(self) -> str | None:
        """Return the hex digest of the whole replica, or None if the replica is empty."""
        root_row = self.level("root").first()
        return root_row and root_row.digest.hex()


def build_tree(
    spark: SparkSession, archive_dir: str, tree_dir: str | None = None
) -> MerkleTree:
    """Build a Merkle tree over every stored byte of a replica and publish it to ``tree_dir`` or a new folder.

    Each leaf hashes a record or a corrupt byte range, together with its file and offset. Each internal node hashes
    its level name and its children's digests, ordered by file and offset.
    """
    leaves = read_warc(spark, archive_dir, with_content=False).drop("record_type")
    nodes = leaves.withColumn(
        "digest",
        F.expr("unhex(sha2(concat_ws(' ', 'record', hex(sha256), offset, file), 256))"),
    )
    folder = resolve_output_folder(spark, tree_dir)
    children = None
    with folder.new_version() as staging:
        for level, parent_expr in _PARENT_KEY_EXPRS.items():
            nodes = (
                nodes if children is None else _build_parent_level(children, level)
            ).withColumn("parent", F.expr(parent_expr))
            (staging / level).write(nodes)
            children = (staging / level).read(nodes.schema)
    return MerkleTree(spark, folder.path)


def _build_parent_level(children: DataFrame, level: str) -> DataFrame:
    sorted_children = F.sort_array(
        F.collect_list(F.struct("file", "offset", F.hex("digest").alias("digest")))
    )
    return (
        children.groupBy(F.col("parent").alias("node"))
        .agg(sorted_children.alias("children"))
        .selectExpr(
            "node",
            "children[0].file AS file",
            "children[0].offset AS offset",
            f"unhex(sha2(concat_ws(' ', '{level}', children.digest), 256)) AS digest",
        )
    )


def audit_replica(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per difference from the trusted tree, or no rows if the trees are equal or both empty.

    ``finding`` is ``altered`` for a record whose bytes changed, ``moved`` for the same bytes at a different offset,
    ``missing`` for a record that cannot be read from the replica's file, ``unexpected`` for one found only in the
    replica, and ``unreadable`` for a corrupt byte range. ``offset`` and ``length`` locate the bytes to restore from
    the trusted ``file``; ``replica_offset`` and ``replica_length`` refer to the replica.
    """
    with ScratchSpace() as scratch:
        parent_keys = (
            trusted.level("root").unionAll(replica.level("root")).select("parent")
        )

        def read_children(tree: MerkleTree, level: str) -> DataFrame:
            return tree.level(level).join(parent_keys, "parent", "left_semi")

        for level in reversed(list(_PARENT_KEY_EXPRS)[1:]):
            trusted_df, replica_df = (
                read_children(tree, level).select("node", "digest")
                for tree in (trusted, replica)
            )
            mismatches = trusted_df.join(
                replica_df.toDF("node", "other"), "node", "full"
            ).filter("NOT digest <=> other")
            parent_keys = scratch.store(mismatches.selectExpr("node AS parent"))
            if level == "root" and parent_keys.isEmpty():
                return _classify_leaf_differences(
                    trusted.level("record").limit(0), replica.level("record").limit(0)
                )
        return materialise(
            _classify_leaf_differences(
                read_children(trusted, "record"), read_children(replica, "record")
            )
        )


def _classify_leaf_differences(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Classify the leaves present on only one side. Records with the same id are matched in offset order."""

    def find_unmatched(
        leaves: DataFrame, other_leaves: DataFrame, side: str
    ) -> DataFrame:
        return leaves.join(other_leaves, "digest", "left_anti").selectExpr(
            "file",
            f"nvl(record_id, '{side}') AS identity",
            "row_number() OVER (PARTITION BY file, record_id ORDER BY offset) AS turn",
            f"struct(record_id, url, offset, length, sha256) AS {side}",
        )

    joined = find_unmatched(trusted, replica, "ours").join(
        find_unmatched(replica, trusted, "theirs"), ["file", "identity", "turn"], "full"
    )
    return joined.selectExpr(
        "file",
        """CASE WHEN theirs IS NULL THEN 'missing'
                WHEN theirs.record_id IS NULL THEN 'unreadable'
                WHEN ours IS NULL THEN 'unexpected'
                WHEN ours.sha256 = theirs.sha256 THEN 'moved'
                ELSE 'altered' END AS finding""",
        "nvl(ours.record_id, theirs.record_id) AS record_id",
        "nvl(ours.url, theirs.url) AS url",
        "ours.offset AS offset",
        "ours.length AS length",
        "theirs.offset AS replica_offset",
        "theirs.length AS replica_length",
    )
