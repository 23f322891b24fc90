"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    crash_before_commit,
    day,
    create_df,
    write_text,
)
from tillwise.models.training import ForestParams
from tillwise.models.uplift import UpliftModel
from tillwise.operators.experiment import clean_exposures
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.plans.inputs import read_exposures
from tillwise.sources import schemas
from tillwise.sources.tables import read_table
from tillwise.streaming import customers


@pytest.fixture
def inbox(folder):
    return f"{folder}/inbox"


@pytest.fixture
def store(folder):
    return f"{folder}/store"


def append_to_stream_source(df, source_dir):
    df.coalesce(1).write.parquet(source_dir, mode="append")


def run_stream_until_crash(table, start_query):
    with crash_before_commit(table), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        start_query().awaitTermination()


def order_lines(spark, *sales):
    rows = [
        {"store_code": "A", "order_date": f"{day(n):%d-%m-%Y}", "sales_amount": amount}
        for n, amount in sales
    ]
    return create_df(spark, schemas.ORDER_LINES, rows)


def test_streaming_uplift_matches_batch_scoring(spark, tiny_dir, folder, inbox, store):
    exposures_df = read_exposures(spark, tiny_dir)
    model = UpliftModel.fit(exposures_df, ForestParams(trees=3, depth=3, bins=16))
    model.save(spark, f"{folder}/model")
    for parity in (0, 1):
        append_to_stream_source(
            read_table(spark, tiny_dir, "exposures").filter(
                col("exposure_id") % 2 == parity
            ),
            inbox,
        )
        customers.start_uplift_stream(
            spark, inbox, f"{folder}/model", store
        ).awaitTermination()
    streamed_df = customers.read_current_uplift(spark, store)
    assert_same_rows(
        streamed_df, model.score(exposures_df).select(*streamed_df.columns)
    )


def test_uplift_stream_parses_once_and_scores_without_shuffle(
    spark, folder, inbox, store, capsys
):
    rows = [
        {"exposure_id": n, "f0": str(n), "treatment": n % 2, "conversion": n // 2 % 2}
        for n in range(40)
    ]
    raw_df = create_df(spark, schemas.EXPOSURES, rows)
    UpliftModel.fit(
        clean_exposures(raw_df), ForestParams(trees=1, depth=1, bins=4)
    ).save(spark, f"{folder}/model")
    append_to_stream_source(raw_df, inbox)
    query = customers.start_uplift_stream(spark, inbox, f"{folder}/model", store)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("try_cast(f0#") == 1
    assert "Exchange" not in plan
    assert customers.read_current_uplift(spark, store).count() == 40
