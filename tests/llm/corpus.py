"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "record",
    "digest",
    "id",
    "first_id",
    "leaked",
    "label",
    "size",
    "key",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ra te vo pi da ju he".split()


def words(seed: int, count: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate ``count`` random words, grouped into eight-word sentences."""
    return " ".join(
        word + "." * (i % 8 == 7)
        for i, word in enumerate(words(seed, count, syllables))
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return the text with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark * (i in positions) for i, word in enumerate(text.split(" "))
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with ``CONFLICTING_COLUMNS`` appended as string columns, each filled with its own name."""
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark, schema + extra_fields, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )


def collect_ordered_column(df: DataFrame, col_name: str) -> list:
    """Collect a column's values in ascending ``doc_id`` order."""
    return [
        row[col_name]
        for row in sorted(
            df.select("doc_id", col_name).collect(), key=lambda row: row.doc_id
        )
    ]


def has_python_eval_or_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains Python evaluation or an exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "InArrow", "Exchange")
    )
