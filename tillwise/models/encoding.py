"""Feature encoding: standardise numeric columns and one-hot encode categorical columns."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    stddev_pop,
    zeroifnull,
)

from tillwise.functions.values import double_or_null, quoted, record
from tillwise.operators.columns import select_features
from tillwise.operators.merging import union_all
from tillwise.operators.ranking import SortOrder
from tillwise.sources import files

# Exceeding this many features indicates that an identifier or free-text column was treated as categorical.
MAX_INPUTS = 2_000


def compute_input_statistics(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Return one row per feature: a numeric column with its mean and population standard deviation, or a category.

    Columns are selected by type. Nulls form their own category in categorical columns and are skipped in numeric ones.
    """
    numeric_cols, categorical_cols = select_features(df, exclude)
    feature_cols = numeric_cols + categorical_cols
    if not feature_cols:
        raise ValueError(
            "The table has no numeric, text or boolean column to learn from"
        )

    def build_feature_struct(name: str, category: Column, **stats: Column) -> Column:
        position = lit(feature_cols.index(name))
        return record(
            column_no=position,
            column_name=lit(name),
            category=category.cast("string"),
            **stats,
        )

    def build_numeric_stats(name: str) -> Column:
        value = double_or_null(name)
        return build_feature_struct(
            name,
            lit(None),
            row_count=count(value),
            mean=avg(value),
            std=stddev_pop(value),
        )

    stats_dfs = []
    if numeric_cols:
        numeric_stats_df = df.agg(
            array(*map(build_numeric_stats, numeric_cols)).alias("inputs")
        )
        stats_dfs.append(
            numeric_stats_df.selectExpr("inline(inputs)", "true AS is_numeric")
        )
    if categorical_cols:
        categories_df = df.select(
            inline(
                array(
                    *[
                        build_feature_struct(name, col(quoted(name)))
                        for name in categorical_cols
                    ]
                )
            )
        )
        counts_df = categories_df.groupBy(*categories_df.columns).agg(
            count("*").alias("row_count")
        )
        stats_dfs.append(
            counts_df.selectExpr(
                "*",
                "double(null) AS mean",
                "double(null) AS std",
                "false AS is_numeric",
            )
        )
    return union_all(stats_dfs)


def input_sort_order() -> SortOrder:
    """Return the vector order of ``compute_input_statistics`` rows: numeric first, then sorted categories, null last."""
    return ["column_no", isnull("category"), "category"]


@dataclass(frozen=True)
class EncodedFeature:
    """One element of a feature vector."""

    column_name: str
    is_numeric: bool
    category: str | None
    mean: float | None
    std: float | None

    def value(self) -> Column:
        """Return the encoded value. Missing numbers are imputed with the mean; unseen categories encode as all zeros."""
        if not self.is_numeric:
            return equal_null(
                col(quoted(self.column_name)).cast("string"), lit(self.category)
            ).cast("double")
        if self.mean is None:
            return lit(0.0)
        return zeroifnull(
            (double_or_null(self.column_name) - self.mean) / (self.std or 1.0)
        )


@dataclass(frozen=True)
class Encoder:
    """Feature preprocessing that is fitted on training data and applied unchanged to new data."""

    inputs: Sequence[EncodedFeature]

    @classmethod
    def fit(
        cls, df: DataFrame, exclude: Collection[str], max_inputs: int = MAX_INPUTS
    ) -> "Encoder":
        """Fit the scaling statistics and categories of all columns that are not excluded."""
        stats_df = (
            compute_input_statistics(df, exclude)
            .orderBy(*input_sort_order())
            .drop("column_no", "row_count")
        )
        inputs = [
            EncodedFeature(**row.asDict()) for row in stats_df.take(max_inputs + 1)
        ]
        if len(inputs) > max_inputs:
            raise ValueError(
                f"{inputs[-1].column_name} takes the model beyond {max_inputs} inputs; exclude it"
            )
        return cls(inputs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Read an encoder from its JSON file."""
        return cls(
            [
                EncodedFeature(**fields)
                for fields in files.read_json_record(spark, path)["inputs"]
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder as a JSON file."""
        files.write_json_record(spark, path, asdict(self))

    def encode(self) -> Column:
        """Return the feature vector as an array of doubles."""
        return array(*[feature.value() for feature in self.inputs])
