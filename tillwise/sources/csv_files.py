"""CSV readers and writers that preserve field values exactly.

All fields are read as strings and cast afterwards to prevent silent data loss: ``read_csv`` fails on a malformed
record, and ``validate_fields`` reports what is wrong with it. Fields may contain newlines, so Spark reads one file per
task. If no field contains a newline, pass ``one_line_records`` to read a file of any size in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_csv,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillwise.functions.parsing import parse_number, parse_integer
from tillwise.functions.values import quoted
from tillwise.operators.columns import trim_headers
from tillwise.operators.profiling import infer_column_types
from tillwise.scratch import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing spaces are preserved.
_QUOTE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {**_QUOTE_OPTIONS, "header": True, "multiLine": True}
# Holds the raw text of a record whose field count differs from the header's; null otherwise.
CORRUPT_RECORD_COLUMN = "_ragged_line"
# Multiline CSV files are not splittable, so cap the output file size regardless of table size.
MAX_ROWS_PER_FILE = 500_000

_INFERRED_TO_SPARK_TYPE = {
    "integer": "bigint",
    "decimal": "double",
    "boolean": "boolean",
    "text": "string",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    encoding: str = UTF_8,
    rename: Mapping[str, str] | None = None,
    infer: bool = False,
    null_words: Sequence[str] = (),
    one_line_records: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Empty fields are null; values such as ``NA`` are null only if in ``null_words``.

    Columns are matched to ``schema`` by name, regardless of order. Undeclared columns stay strings or, with ``infer``,
    are cast to a type that fits all their values. See ``read_raw_fields`` and ``cast_fields_strict`` for failure cases.
    """
    raw_df = read_raw_fields(spark, path, encoding, rename, one_line_records)
    if null_words:
        raw_df = raw_df.replace(
            list(null_words), None, [quoted(name) for name in _get_field_names(raw_df)]
        )
    df = cast_fields_strict(raw_df, schema)
    declared_types = _parse_schema(schema)
    undeclared_columns = [name for name in df.columns if name not in declared_types]
    return (
        _cast_to_inferred_types(df, undeclared_columns)
        if infer and undeclared_columns
        else df
    )


def read_raw_fields(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    rename: Mapping[str, str] | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Read all fields as strings, plus ``CORRUPT_RECORD_COLUMN``. Headers are trimmed, then mapped through ``rename``.

    The read fails if any file's header differs from the first file's.
    """
    header_df = spark.read.csv(
        path, encoding=encoding, **CSV_OPTIONS | {"multiLine": not one_line_records}
    )
    column_names = [
        (rename or {}).get(name, name) for name in trim_headers(header_df).columns
    ]
    reader = spark.read.options(
        **build_reader_options(encoding, one_line_records), enforceSchema=False
    )
    return reader.csv(path, build_raw_schema(header_df.columns)).toDF(
        *column_names, CORRUPT_RECORD_COLUMN
    )


def build_raw_schema(column_names: Sequence[str]) -> StructType:
    """Build an all-string schema from the given columns and the corrupt record column."""
    return StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, CORRUPT_RECORD_COLUMN)
        ]
    )


def build_reader_options(encoding: str, one_line_records: bool = False) -> dict:
    """Build reader options for ``build_raw_schema``. Column pruning is disabled so the parser can count all fields."""
    parser_options = {
        "multiLine": not one_line_records,
        "columnPruning": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return {**CSV_OPTIONS, **parser_options, "encoding": encoding}


def cast_fields_strict(raw_df: DataFrame, schema: str | None) -> DataFrame:
    """Cast fields to their declared types. Evaluating a corrupt record or an uncastable value fails the job.

    Blanks and ``NaN`` in non-string columns are treated as null.
    """
    column_types = _get_non_string_types(raw_df, schema)
    corrupt_record = col(CORRUPT_RECORD_COLUMN)
    field_count_error = raise_error(
        concat(lit("A line has the wrong number of fields: "), corrupt_record)
    )

    def cast_column(name: str) -> Column:
        value = raw_value = col(quoted(name))
        if name in column_types:
            error_message = concat(
                lit(
                    f"A row's {name} is missing or not of type {column_types[name].simpleString()}: "
                ),
                raw_value,
            )
            has_value = ~trim(raw_value).isin("", "NaN")
            value = coalesce(
                _try_cast(raw_value, column_types[name]),
                when(has_value, raise_error(error_message)),
            )
        return (
            when(corrupt_record.isNull(), value)
            .otherwise(field_count_error)
            .alias(name)
        )

    return raw_df.select(*map(cast_column, _get_field_names(raw_df)))


def validate_fields(raw_df: DataFrame, schema: str) -> DataFrame:
    """Cast fields where possible, and add ``line_status`` and a ``raw_line`` containing the original field values.

    The status is ``bad_shape`` for a wrong field count, ``bad_number`` or ``bad_value`` if a non-null field fails a
    numeric or non-numeric cast, and ``ok`` otherwise. The ``delivered`` struct holds each field's raw string.
    """
    column_types = _get_non_string_types(raw_df, schema)
    raw_struct = struct(*map(quoted, _get_field_names(raw_df)))
    df = raw_df.withColumn("delivered", raw_struct)
    df = df.withColumns(
        {
            name: _try_cast(col(quoted(name)), data_type)
            for name, data_type in column_types.items()
        }
    )

    def has_cast_failure(is_numeric: bool) -> Column:
        column_names = [
            name
            for name, data_type in column_types.items()
            if isinstance(data_type, IntegralType | DoubleType) == is_numeric
        ]
        cast_failures = [
            isnull(quoted(name)) & col("delivered")[name].isNotNull()
            for name in column_names
        ]
        return reduce(or_, cast_failures, lit(False))

    status = when(isnotnull(CORRUPT_RECORD_COLUMN), "bad_shape")
    status = status.when(has_cast_failure(is_numeric=True), "bad_number").when(
        has_cast_failure(is_numeric=False), "bad_value"
    )
    raw_line = coalesce(CORRUPT_RECORD_COLUMN, to_csv("delivered", _QUOTE_OPTIONS))
    return df.withColumns(
        {"line_status": status.otherwise("ok"), "raw_line": raw_line}
    ).drop(CORRUPT_RECORD_COLUMN)


def add_record_numbers(raw_df: DataFrame, column_name: str) -> DataFrame:
    """Add 1-based record numbers to the output of ``read_raw_fields``, in file order regardless of input splits.

    The files are parsed once and the records are never shuffled: each split's offset depends only on the row counts
    of the preceding splits, which come from a broadcast table with one row per split.
    """
    file_metadata = raw_df.metadataColumn("_metadata")
    split_keys = {
        "_file": file_metadata["file_path"],
        "_start": file_metadata["file_block_start"],
    }
    records_df = materialize(
        raw_df.withColumns({**split_keys, "_place": monotonically_increasing_id()})
    )
    split_sizes_df = records_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy(*split_keys)) - col("size") - col("first") + 1
    )
    joined_df = records_df.join(
        broadcast(split_sizes_df.select(*split_keys, offset.alias("_shift"))),
        list(split_keys),
    )
    return joined_df.select(
        expr("_place + _shift").alias(column_name), *map(quoted, raw_df.columns)
    )


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = UTF_8,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite ``path`` with row-capped CSV files in partition order, and read them back with the same schema."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).csv(
        path, mode="overwrite", encoding=encoding
    )
    return df.sparkSession.read.csv(path, df.schema, encoding=encoding, **CSV_OPTIONS)


def _get_field_names(raw_df: DataFrame) -> list[str]:
    return [name for name in raw_df.columns if name != CORRUPT_RECORD_COLUMN]


def _parse_schema(schema: str | None) -> dict[str, DataType]:
    return (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )


def _get_non_string_types(raw_df: DataFrame, schema: str | None) -> dict[str, DataType]:
    return {
        name: data_type
        for name, data_type in _parse_schema(schema).items()
        if name in raw_df.columns and data_type != StringType()
    }


def _try_cast(raw_value: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        return parse_integer(raw_value).try_cast(kind)
    return (
        parse_number(raw_value)
        if isinstance(kind, DoubleType)
        else raw_value.try_cast(kind)
    )


def _cast_to_inferred_types(df: DataFrame, column_names: list[str]) -> DataFrame:
    inferred_types = (
        infer_column_types(df.select(*map(quoted, column_names)))
        .select("column_name", "kind")
        .collect()
    )
    return df.withColumns(
        {
            name: col(quoted(name)).cast(_INFERRED_TO_SPARK_TYPE[kind])
            for name, kind in inferred_types
        }
    )
