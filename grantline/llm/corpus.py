"""DataFrame helpers shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.operators.components import connected_components
from grantline.operators.evaluation import unique_column_name
from grantline.operators.joins import lookup

# Tables with fewer bytes per core than this are repartitioned, as too few input splits would leave cores idle.
_REPARTITION_BYTES_PER_CORE = 4 * 2**20
_MIN_PARTITION_BYTES = 2**18

# The Bloom filter of ids has at most this many 64-bit words, one per row. Each id sets bits in a single word.
_FILTER_WORDS = 2**21
_BLOOM_BITS_PER_ID = 3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are left unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    is_small = _MIN_PARTITION_BYTES < n_bytes < n_cores * _REPARTITION_BYTES_PER_CORE
    return (
        df.repartition(n_cores) if is_small and len(df.inputFiles()) < n_cores else df
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    struct_col = unique_column_name(df)
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as a join key in place of the full text."""
    return F.unhex(F.sha2("text", 256))


def join_doc_results(
    docs: DataFrame, results: DataFrame, func: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Left-join ``results`` and return ``func(docs, result)``, where ``result`` is the matched row as a struct or null.

    ``results`` must have at most one row per ``doc_id`` and ``digest``. The digest distinguishes rows that share
    an id, and the id spreads duplicate texts across partitions to avoid skew.
    """
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "finding")
    result = F.col(result_col)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.col(digest_col) == result["digest"]
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    return func(joined.drop(digest_col), result).drop(result_col)


def join_sparse_doc_results(
    docs: DataFrame, results: DataFrame, func: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Like ``join_doc_results``, for when most documents have no result. Those are scanned twice instead of shuffled.

    Documents are prefiltered with a broadcast Bloom filter of bounded size. With 15 million results the false
    positive rate is about 4%; more results raise that rate and add needless join work, but never change the output.
    """
    filter_col = unique_column_name(docs, "filter")
    word_index = F.pmod(
        F.shiftright(F.xxhash64("doc_id"), 6 * _BLOOM_BITS_PER_ID), F.lit(_FILTER_WORDS)
    )
    bit_positions = [
        f"int(shiftright(xxhash64(doc_id), {6 * n}) & 63)"
        for n in range(_BLOOM_BITS_PER_ID)
    ]
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        results.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .select(F.struct("*").alias(filter_col))
    )
    might_contain = (word_index == F.col(filter_col)["word"]) & (
        bit_mask.bitwiseAND(F.col(filter_col)["bits"]) == bit_mask
    )
    candidates, unmatched = (
        docs.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return join_doc_results(candidates, results, func).unionAll(
        join_doc_results(unmatched, results.limit(0), func)
    )


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``component`` so that all components connected by ``edges`` (pairs of components) share one label."""
    if edges.isEmpty():
        return nodes
    label_mapping = connected_components(edges.toDF("node", "neighbour")).toDF(
        "component", "merged"
    )
    joined = nodes.join(label_mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def with_component_id(nodes: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's ``component``."""
    min_ids = nodes.groupBy("component").agg(F.min(id_column).alias("component_id"))
    return lookup(nodes, min_ids, ["component"])
