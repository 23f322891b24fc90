"""Five-stage pipeline that turns raw documents into training tokens, writing each stage's output as Parquet.

Each stage takes the Spark session, the previous stage's output, and the directory containing the labels and benchmark
tables. All stages except the last preserve the input columns. Every stage handles empty tables, nulls in any column,
duplicate rows, texts of any length and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillwise.llm import queries
from tillwise.llm.decontamination import Decontaminator
from tillwise.llm.frames import unique_column_name
from tillwise.llm.jaccard_join import JaccardJoin
from tillwise.llm.pseudonyms import pseudonymize
from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import read_table, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return queries.train_quality_model(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster. Rows with no words are always kept."""
    return JaccardJoin().keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in ``sf_dir``. Rows with null text are kept."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms, preserving all rows, null texts and text lengths."""
    spans_col = unique_column_name(docs, "pseudonyms")
    return pseudonymize(
        docs, queries.get_pseudonym_key(spark), spans_col=spans_col
    ).drop(spans_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``. All rows are kept, and null text yields no tokens."""
    return (
        queries.load_default_codec()
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output under a new shared scratch path."""
    output_dir = new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
