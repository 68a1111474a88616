"""Helpers that avoid recomputation and low parallelism in Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TASKS_PER_SPLIT = 8


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch only if it has so few partitions that at least half the cores would be idle.

    Raw text compresses tenfold and is slow to parse, so even a split that is small on disk makes a long task.
    """
    n_splits = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(n_cores, n_splits * _TASKS_PER_SPLIT))
        if 0 < 2 * n_splits <= n_cores
        else df
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parse or a hash, that is evaluated only once per row.

    The optimiser inlines a plain column's expression into every filter and join condition that uses it.
    It cannot push those predicates below a generator, so the value is wrapped in ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame that feeds several writes. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def unique_column_name(rows: DataFrame, prefix: str = "working") -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    return next(
        name
        for suffix in range(len(existing_names) + 1)
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )
