"""Test the batched PCA projection against MLlib's PCA."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector

from tillwise.models.rotation import compute_principal_axes, project_onto_axes


def test_projects_onto_principal_axes_with_nonzero_variance(spark):
    rng = np.random.default_rng(1)
    inputs = np.column_stack(
        [rng.normal(size=(200, 2)), np.eye(3)[rng.integers(3, size=200)], np.zeros(200)]
    )
    df = spark.createDataFrame(
        pa.table({"inputs": inputs.tolist(), "id": range(200)})
    ).repartition(3)
    projected = (
        project_onto_axes(df, compute_principal_axes(df, 6)).orderBy("id").collect()
    )
    mllib_pca = PCA(k=4, inputCol="vector", outputCol="turned").fit(
        df.withColumn("vector", array_to_vector("inputs"))
    )
    assert np.abs([row.features.toArray() for row in projected]) == pytest.approx(
        np.abs(inputs @ mllib_pca.pc.toArray())
    )


def test_constant_inputs_keep_one_axis(spark):
    assert compute_principal_axes(
        spark.range(3).selectExpr("array(1D, 0D) AS inputs"), 2
    ).shape == (2, 1)
