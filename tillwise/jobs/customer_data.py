"""Jobs that clean the three raw customer files.

``rename`` maps source header names to the library's column names. ``id_type`` is the type of ``customer_id``: pass
``string`` for non-integer ids. ``one_line_records`` declares that no field contains a line break, which allows a
single large file to be read in parallel. A row with the wrong field count or an unparseable number fails the job,
except in ``take_in_invoice_lines``, which quarantines such rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, expr, isnull, lit, raise_error

from tillwise.jobs.runs import (
    JobResult,
    finish_job,
    write_lines_by_outcome,
    write_job_output,
)
from tillwise.operators import purchases, subscribers
from tillwise.operators.columns import require_columns
from tillwise.operators.experiment import (
    EXPOSURE_KEY,
    clean_exposures,
    summarize_extract,
)
from tillwise.operators.merging import union_all
from tillwise.operators.ranking import find_cutoffs
from tillwise.operators.sampling import with_row_ids
from tillwise.operators.subscribers import CUSTOMER_KEY
from tillwise.scratch import materialize, new_scratch_path
from tillwise.session import run_concurrently
from tillwise.sources import schemas
from tillwise.sources.csv_files import (
    LATIN_1,
    UTF_8,
    validate_fields,
    add_record_numbers,
    read_csv,
    read_raw_fields,
    cast_fields_strict,
)
from tillwise.sources.tables import write_table

EXTRACT_ROWS = 8_000_000
ID_TYPE = "bigint"
RECORD_KEY = "record_no"


def inspect_subscribers(
    spark: SparkSession, subscribers_csv: str, rename: Mapping[str, str] | None = None
) -> JobResult:
    """Infer each column's type and modelling role by scanning all rows of a file with an unknown schema."""
    roles = materialize(
        subscribers.infer_column_roles(read_csv(spark, subscribers_csv, rename=rename))
    )
    return finish_job(
        "inspect_subscribers", roles, columns=[row.asDict() for row in roles.collect()]
    )


def store_clean_subscribers(
    spark: SparkSession,
    subscribers_csv: str,
    clean_path: str,
    rename: Mapping[str, str] | None = None,
    id_type: str = ID_TYPE,
    null_words: Sequence[str] = (),
) -> JobResult:
    """Clean and write subscriber data for churn modelling. Types are inferred for columns outside the schema."""
    schema = _replace_id_type(schemas.SUBSCRIBERS, id_type)
    raw_df = read_csv(
        spark, subscribers_csv, schema, rename=rename, infer=True, null_words=null_words
    )
    clean_df = _ensure_key(subscribers.clean_subscribers(raw_df), CUSTOMER_KEY)
    return write_job_output("store_clean_subscribers", clean_df, clean_path)


def take_in_invoice_lines(
    spark: SparkSession,
    invoices_csv: str,
    output_path: str,
    rename: Mapping[str, str] | None = None,
    id_type: str = ID_TYPE,
) -> JobResult:
    """Parse and validate a Latin-1 invoice export that may contain malformed lines, without dropping any.

    Under ``output_path``, partition ``outcome=accepted`` holds the valid lines and ``outcome=quarantine`` the rejected
    ones, with their raw text and rejection reason. Both keep the original fields in ``delivered``. Quantity, price
    and customer id are null for rejected lines.
    """
    raw_fields = read_raw_fields(spark, invoices_csv, LATIN_1, rename)
    lines = validate_fields(
        raw_fields, _replace_id_type(schemas.INVOICE_LINES, id_type)
    )
    numeric_cols = ("quantity", "price", CUSTOMER_KEY)
    null_if_invalid = {
        name: expr(f"if(line_status = 'ok', {name}, NULL)") for name in numeric_cols
    }
    lines = require_columns(lines, numeric_cols, "invoice lines").withColumns(
        null_if_invalid
    )
    return write_lines_by_outcome("take_in_invoice_lines", lines, output_path)


def store_clean_purchases(
    spark: SparkSession,
    invoices_csv: str,
    clean_path: str,
    rename: Mapping[str, str] | None = None,
    id_type: str = ID_TYPE,
) -> JobResult:
    """Write the valid purchases from Latin-1 invoice files, and report how many have no parseable date."""
    clean_df = _read_purchases(spark, invoices_csv, rename, id_type)
    null_dates = count_if(isnull("invoice_time"))
    return write_job_output(
        "store_clean_purchases", clean_df, clean_path, unreadable_dates=null_dates
    )


def store_rfm(
    spark: SparkSession,
    invoices_csv: str,
    rfm_path: str,
    rename: Mapping[str, str] | None = None,
    id_type: str = ID_TYPE,
) -> JobResult:
    """Compute and write each customer's recency, frequency and monetary value from Latin-1 invoice files."""
    activity = purchases.customer_activity(
        _read_purchases(spark, invoices_csv, rename, id_type)
    )
    rfm = purchases.with_recency(activity).select(CUSTOMER_KEY, *purchases.RFM_MEASURES)
    written_df, counts = run_concurrently(
        lambda: write_table(rfm, rfm_path),
        activity.selectExpr(
            "count(*) AS row_count",
            "zeroifnull(sum(undated_lines)) AS unreadable_dates",
        ).first,
    )
    return finish_job("store_rfm", written_df, **counts.asDict())


def store_clean_exposures(
    spark: SparkSession,
    exposures_csv: str,
    clean_path: str,
    rename: Mapping[str, str] | None = None,
    id_type: str = ID_TYPE,
    keys: Sequence[str] = (EXPOSURE_KEY,),
    one_line_records: bool = False,
) -> JobResult:
    """Clean the full experiment log and write its key, numeric feature, treatment and conversion columns."""
    clean_df = clean_exposures(
        _read_exposures(spark, exposures_csv, rename, id_type, one_line_records), keys
    )
    return write_job_output("store_clean_exposures", clean_df, clean_path)


def import_experiment_log(
    spark: SparkSession,
    exposures_csv: str,
    clean_path: str,
    rename: Mapping[str, str] | None = None,
    one_line_records: bool = False,
) -> JobResult:
    """Clean an experiment log that has no ids, adding the 1-based position ``record_no`` as a surrogate key."""
    fields = add_record_numbers(
        read_raw_fields(spark, exposures_csv, UTF_8, rename, one_line_records),
        RECORD_KEY,
    )
    clean_df = clean_exposures(
        cast_fields_strict(fields, schemas.EXPOSURES), [RECORD_KEY]
    )
    return write_job_output("import_experiment_log", clean_df, clean_path)


def extract_first_exposures(
    spark: SparkSession,
    exposures_csv: str,
    extracts_path: str,
    row_caps: Sequence[int] = (EXTRACT_ROWS,),
    rename: Mapping[str, str] | None = None,
    one_line_records: bool = False,
) -> JobResult:
    """Write exactly the first ``n`` cleaned rows of the log to a ``row_cap=<n>`` directory for each cap.

    The CSV files are parsed once and staged as Parquet. Cutoffs are computed from the key column alone, and each
    smaller extract is filtered from the next larger one. Returns a summary of each extract, read back from storage.
    """
    raw_df = _read_exposures(spark, exposures_csv, rename, ID_TYPE, one_line_records)
    source_df = write_table(clean_exposures(raw_df), new_scratch_path(spark))
    summaries = []
    caps = sorted(set(row_caps), reverse=True)
    cutoffs = find_cutoffs(
        source_df.select(EXPOSURE_KEY),
        [EXPOSURE_KEY],
        [lit(True)] * len(caps),
        lambda _: caps,
    )
    for cap, cutoff in zip(caps, cutoffs):
        source_df = write_table(
            source_df.filter(cutoff.selected), f"{extracts_path}/row_cap={cap}"
        )
        summaries.append(
            summarize_extract(source_df).select(
                lit(cap).cast("bigint").alias("row_cap"), "*"
            )
        )
    sizes = {str(cap): cutoff.taken for cap, cutoff in zip(caps, cutoffs)}
    return finish_job(
        "extract_first_exposures",
        union_all(summaries),
        log_rows=cutoffs[0].total,
        extract_rows=sizes,
    )


def _read_exposures(
    spark: SparkSession,
    path: str,
    rename: Mapping[str, str] | None,
    id_type: str,
    one_line_records: bool,
) -> DataFrame:
    schema = _replace_id_type(schemas.EXPOSURES, id_type)
    return _ensure_key(
        read_csv(spark, path, schema, rename=rename, one_line_records=one_line_records),
        EXPOSURE_KEY,
    )


def _read_purchases(
    spark: SparkSession, path: str, rename: Mapping[str, str] | None, id_type: str
) -> DataFrame:
    lines = read_csv(
        spark, path, _replace_id_type(schemas.INVOICE_LINES, id_type), LATIN_1, rename
    )
    return purchases.clean_purchases(lines)


def _replace_id_type(schema: str, id_type: str) -> str:
    return schema.replace(f"{CUSTOMER_KEY} {ID_TYPE}", f"{CUSTOMER_KEY} {id_type}")


def _ensure_key(rows: DataFrame, key: str) -> DataFrame:
    """Generate row ids if the key column is absent, and fail on null keys, since splits and joins depend on it."""
    if key not in rows.columns:
        return with_row_ids(rows, key)
    error_message = f"A row's {key} is missing or not of type {rows.schema[key].dataType.simpleString()}"
    return rows.withColumn(key, coalesce(key, raise_error(error_message)))
