"""Fixtures that make Spark plan small test DataFrames the same way as stored tables."""

import pytest


@pytest.fixture
def fully_optimized(setting):
    """Disable local relations, over which Spark evaluates expressions before the optimizer has rewritten them."""
    setting("spark.sql.execution.arrow.localRelationThreshold", "0")
