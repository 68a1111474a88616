"""Row counts collected during a write."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write the DataFrame and return its row count, computed in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]
