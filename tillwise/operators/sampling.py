"""Exact-size samples and train/test splits that are reproducible regardless of row order or partitioning.

Rows are ordered by a seeded hash of their unique key. Spark's built-in ``sample`` and ``randomSplit`` return
only approximate sizes, and select different rows whenever the file layout changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillwise.functions.targeting import fraction_to_count
from tillwise.operators.ranking import (
    Cutoff,
    KeyRanges,
    Ranking,
    find_cutoffs,
    find_top_fraction_cutoff,
)
from tillwise.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2
TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split`` column, plus the train and test row counts per stratum."""

    rows: DataFrame
    train_sizes: Sequence[int]
    test_sizes: Sequence[int]

    @property
    def train(self) -> DataFrame:
        """The training set, without the ``split`` column."""
        return self.rows.filter(col("split") == TRAIN).drop("split")

    @property
    def test(self) -> DataFrame:
        """The test set, without the ``split`` column."""
        return self.rows.filter(col("split") == TEST).drop("split")

    @property
    def sizes(self) -> dict[str, int]:
        """The total train and test row counts."""
        return {"train_rows": sum(self.train_sizes), "test_rows": sum(self.test_sizes)}


def random_order(df: DataFrame, key: str, seed: int = SEED) -> KeyRanges:
    """Return a pseudo-random row ordering that depends only on the key values and the seed."""
    return KeyRanges.hashed(df, [xxhash64(lit(seed), key), key])


def sample_exact(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement (all rows if there are fewer), numbered by ``draw_no``."""
    return Ranking(df, random_order(df, key, seed)).numbered("draw_no", limit=size)


def random_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Split into train and test sets, with exactly ``ceil(n * test_fraction)`` test rows."""
    return _split_by_cutoffs(
        df, [find_top_fraction_cutoff(df, random_order(df, key, seed), test_fraction)]
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    classes: Sequence = (0, 1),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Split like ``random_split``, preserving class proportions and dropping rows whose label is not in ``classes``."""
    df = df.filter(col(label_col).isin(*classes))
    cutoffs = find_cutoffs(
        df,
        random_order(df, key, seed),
        [col(label_col) == value for value in classes],
        lambda sizes: apportion(fraction_to_count(sum(sizes), test_fraction), sizes),
    )
    return _split_by_cutoffs(df, cutoffs)


def apportion(count: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``count`` in proportion to ``sizes`` by the largest remainder method; ties go to the lower index."""
    quotas = [divmod(count * size, sum(sizes) or 1) for size in sizes]
    unallocated = count - sum(quotient for quotient, _ in quotas)
    round_up_indices = sorted(range(len(sizes)), key=lambda index: -quotas[index][1])[
        :unallocated
    ]
    return [
        quotient + (index in round_up_indices)
        for index, (quotient, _) in enumerate(quotas)
    ]


def with_row_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add consecutive row IDs, in storage order, as a surrogate key for a table that has no key."""
    materialized_df = materialize(
        df.withColumn("_stored_at", monotonically_increasing_id())
    )
    return (
        Ranking(materialized_df, ["_stored_at"])
        .numbered(id_col, start)
        .drop("_stored_at")
    )


def _split_by_cutoffs(df: DataFrame, cutoffs: Sequence[Cutoff]) -> Split:
    split_expr = coalesce(*[when(c.selected, TEST) for c in cutoffs], lit(TRAIN))
    return Split(
        df.withColumn("split", split_expr),
        [c.total - c.taken for c in cutoffs],
        [c.taken for c in cutoffs],
    )
