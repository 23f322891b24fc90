"""Shared classifier training utilities: size-limited sampling of labelled texts and an Adam optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length

from tillwise.llm.frames import select_keyed_texts, text_digest, text_or_empty


@dataclass(frozen=True)
class SampleLimit:
    """Limits on a classifier's training sample: the number of distinct texts and their total size in bytes."""

    rows: int = 20_000
    text_bytes: int = 24 << 20

    def take(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return a deterministic random sample, deduplicated by text, with a ``digest`` column added."""
        df = df.withColumn("digest", text_digest(text_col))
        selected_df = self.choose(
            df.select(
                "digest", octet_length(text_or_empty(text_col)).alias("bytes")
            ).distinct()
        )
        return df.join(selected_df, "digest", "left_semi").dropDuplicates(["digest"])

    def choose(self, candidates_df: DataFrame) -> DataFrame:
        """Select rows whose ``bytes`` fit the budget, in ``digest`` (pseudorandom) order, with a broadcast hint."""
        head = (
            candidates_df.filter(col("bytes") <= self.text_bytes)
            .orderBy("digest")
            .limit(self.rows)
            .toArrow()
        )
        remaining_bytes, mask = self.text_bytes, []
        for size in head["bytes"].to_pylist():
            mask.append(size <= remaining_bytes)
            remaining_bytes -= size * mask[-1]
        selected = head.filter(pa.array(mask, pa.bool_()))
        return broadcast(
            candidates_df.sparkSession.createDataFrame(selected, candidates_df.schema)
        )


def collect_labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of full texts and their labels in random order. Selection shuffles only ids and digests.

    Null ids and labels other than 0 and 1 are ignored. Duplicate texts are merged and their labels averaged.
    """
    label = col(label_col).cast("double")
    valid_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .select(col(id_col).alias("id"), label.alias("label"))
        .distinct()
    )
    texts_df = select_keyed_texts(docs_df, id_col, text_col)
    candidates_df = texts_df.select(
        "id", "digest", octet_length("text").alias("bytes")
    ).join(valid_labels_df, "id")
    selected_df = limit.choose(
        candidates_df.groupBy("digest", "bytes").agg(avg("label").alias("label"))
    )
    sample = (
        texts_df.join(selected_df, "digest")
        .select("digest", "text", "label")
        .dropDuplicates(["digest"])
    )
    sample = sample.toArrow().sort_by("digest")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize_with_adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[..., list[np.ndarray]],
    steps: int,
    rate: float,
    floor: float = -np.inf,
) -> list[np.ndarray]:
    """Run Adam in place with learning rate decay, clipping all parameters to a minimum of ``floor``."""
    first_moments, second_moments = [
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    ]
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (1 - step / (steps + 1)))
        for param, gradient, m, v in zip(
            parameters, gradient_fn(*parameters), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
            np.maximum(param, floor, out=param)
    return parameters
