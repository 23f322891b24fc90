"""Project feature arrays onto their principal axes (PCA) and convert them to MLlib vectors, in Arrow batches.

MLlib's own converters and transformers deserialize and rebuild every row, which costs far more than a linear fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VARIANCE_TOLERANCE = 1e-13
_DENSE_VECTOR_TYPE = 1


def compute_principal_axes(df: DataFrame, feature_count: int) -> np.ndarray:
    """Return the principal axes of ``inputs`` as columns, by descending variance. At least one is always returned."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((feature_count + 1, feature_count + 1))
        for batch in batches:
            values = np.column_stack(
                [
                    np.ones(len(batch)),
                    batch["inputs"].flatten().to_numpy().reshape(-1, feature_count),
                ]
            )
            gram += values.T @ values
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partials_df = df.select("inputs").mapInArrow(
        compute_gram_matrix, "cell bigint, product double"
    )
    sums = (
        partials_df.groupBy("cell")
        .agg(F.sum("product").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    moments = sums.reshape(feature_count + 1, -1) / sums[0]
    variances, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    )
    return axes[:, ::-1][
        :, : max(1, np.count_nonzero(variances > _VARIANCE_TOLERANCE * variances.sum()))
    ]


def project_onto_axes(df: DataFrame, axes: np.ndarray) -> DataFrame:
    """Replace the ``inputs`` column with ``features``, a dense vector of its projection onto the axes."""
    field_names = VectorUDT.sqlType().names

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = len(batch)
            values = batch["inputs"].flatten().to_numpy().reshape(-1, len(axes)) @ axes
            lists = pa.ListArray.from_arrays(
                np.arange(count + 1) * axes.shape[1], values.ravel()
            )
            sparse_fields = pa.nulls(count, pa.int32()), pa.nulls(
                count, pa.list_(pa.int32())
            )
            vectors = pa.StructArray.from_arrays(
                [np.full(count, _DENSE_VECTOR_TYPE, np.int8), *sparse_fields, lists],
                field_names,
            )
            yield batch.drop_columns("inputs").append_column("features", vectors)

    return df.mapInArrow(
        project_batches,
        StructType([*df.drop("inputs").schema, StructField("features", VectorUDT())]),
    )
