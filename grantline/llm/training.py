"""Shared training utilities for this package's small networks: bounded sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def balanced_sample(
    labelled_df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, with an equal quota for each label.

    The hash, added as ``draw``, is first used to downsample each label to about twice its quota on the map side,
    so only those rows are shuffled.
    """
    label_counts = labelled_df.groupBy(label_col).count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(f"{label_col} has more than {max_rows} values")
    quota = max_rows // max(len(label_counts), 1)
    hashed_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53)) / 2**53
    )
    if not label_counts:
        return hashed_df
    fractions = F.create_map(
        *[
            F.lit(item)
            for value, n_rows in label_counts
            for item in (value, (2 * quota + 16) / n_rows)
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy("draw", *labelled_df.columns)
    )
    downsampled_df = hashed_df.filter(F.col("draw") < fractions[F.col(label_col)])
    return (
        downsampled_df.withColumn("place", row_number)
        .filter(F.col("place") <= quota)
        .drop("place")
    )


def init_layer_weights(
    rng: np.random.Generator, n_inputs: int, n_outputs: int
) -> np.ndarray:
    """Return random layer weights, scaled to preserve the variance of the inputs (LeCun initialisation)."""
    return (rng.standard_normal((n_inputs, n_outputs)) / np.sqrt(n_inputs)).astype(
        np.float32
    )


def minimise_with_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    n_steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Optimise the weights in place using Adam with decoupled weight decay and linear learning rate decay to zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        current_rate = rate * (1 - (step - 1) / n_steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= current_rate * (update + decay * weights[name])
