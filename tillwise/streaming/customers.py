"""Streaming jobs that compute RFM metrics from invoice lines and uplift scores from exposures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.models.uplift import UpliftModel
from tillwise.operators import purchases
from tillwise.operators.experiment import EXPOSURE_KEY, clean_exposures
from tillwise.operators.merging import union_all
from tillwise.scratch import materialize
from tillwise.session import settings_applied
from tillwise.sources import schemas
from tillwise.sources.stored import KeyedTable
from tillwise.streaming.arrivals import CATCH_UP, Arrivals

_CUSTOMER_SCHEMA = "customer_id bigint, frequency bigint, monetary double, last_purchase timestamp_ntz, undated_lines bigint"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SCORE_SCHEMA = f"{EXPOSURE_KEY} bigint, uplift double, uplift_segment string"


def follow_rfm(
    spark: SparkSession, inbox_path: str, store_path: str, arrivals: Arrivals = CATCH_UP
) -> StreamingQuery:
    """Start a stream that incrementally updates each customer's RFM metrics from incoming invoice lines.

    Each micro-batch appends deltas to the stored totals of the customers it contains. Invoices are deduplicated in
    Spark's state store, so an invoice that spans batches is counted once. A newer purchase changes every customer's
    recency, so recency is computed at read time.
    """

    def process_batch(activity_df: DataFrame, batch_id: str) -> None:
        # Materialize even an already committed batch; otherwise its invoices would not reach the state store.
        deltas_df = materialize(purchases.add_activity(activity_df))
        _open_customer_table(activity_df.sparkSession, store_path).add(
            deltas_df, batch_id
        )

    purchases_df = purchases.clean_purchases(
        arrivals.read(spark, inbox_path, schemas.INVOICE_LINES)
    )
    lines_df = purchases_df.selectExpr(
        "customer_id",
        "0L AS frequency",
        "zeroifnull(total_price) AS monetary",
        "invoice_time AS last_purchase",
        "bigint(invoice_time IS NULL) AS undated_lines",
    )
    invoices_df = purchases_df.select("customer_id", "invoice").dropna()
    new_invoices_df = invoices_df.distinct().selectExpr(
        "customer_id", "1L AS frequency"
    )
    _open_customer_table(spark, store_path).create()
    with settings_applied(spark, _ROCKSDB_STATE_SETTINGS):
        return arrivals.follow(
            union_all([lines_df, new_invoices_df], fill_missing=True),
            store_path,
            process_batch,
        )


def read_current_rfm(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the RFM table as of the last committed batch."""
    customers_df = purchases.with_recency(
        _open_customer_table(spark, store_path).read()
    )
    return customers_df.select("customer_id", *purchases.RFM_MEASURES)


def start_uplift_stream(
    spark: SparkSession,
    inbox_path: str,
    model_path: str,
    store_path: str,
    arrivals: Arrivals = CATCH_UP,
) -> StreamingQuery:
    """Score incoming exposures with the saved uplift model. Spark's file sink appends each row exactly once."""
    exposures_df = clean_exposures(arrivals.read(spark, inbox_path, schemas.EXPOSURES))
    scores_df = (
        UpliftModel.load(spark, model_path)
        .score(exposures_df)
        .select(EXPOSURE_KEY, "uplift", "uplift_segment")
    )
    return arrivals.writer(scores_df, store_path).start(
        f"{store_path}/scores", "parquet"
    )


def read_current_uplift(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the uplift scores from all committed batches."""
    return spark.read.schema(_SCORE_SCHEMA).parquet(f"{store_path}/scores")


def _open_customer_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{store_path}/customers",
        _CUSTOMER_SCHEMA,
        ["customer_id"],
        combine=purchases.add_activity,
    )
