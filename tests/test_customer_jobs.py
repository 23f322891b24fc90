"""Tests for the customer jobs, from raw files to the exported target list."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, run_sql, write_text
from tillwise.jobs import customer_data, targeting
from tillwise.jobs.runs import StepFailed
from tillwise.models.training import CHURN_BOOSTING, ForestParams
from tillwise.plans import shared_sql
from tillwise.sources.csv_files import LATIN_1, write_csv
from tillwise.sources.tables import read_table, table_path

INVOICES = (
    "Invoice,description,quantity,invoice_date,price,customer_id\n"
    '1," £5 café\n""set"" ",2,2024-01-01 10:00:00,2.5,7\n'
    "2,undated,1,pending,NaN,7\n"
    "C3,cancelled,1,pending,1.0,7\n"
)


def read_exported_user_ids(folder):
    readers = [
        csv.DictReader(path.read_text().splitlines())
        for path in sorted(folder.glob("*.csv"))
    ]
    return [int(row["user_id"]) for reader in readers for row in reader]


def test_cleans_latin_1_invoices_and_reports_unparseable_dates(spark, folder):
    path = write_text(folder, "in.csv", INVOICES, "latin-1")
    column_mapping = {"Invoice": "invoice"}
    clean_result = customer_data.store_clean_purchases(
        spark, path, f"{folder}/clean", column_mapping
    )
    assert clean_result.report == {"row_count": 2, "unreadable_dates": 1}
    assert_same_rows(
        clean_result.rows.select("description", "total_price"),
        [(' £5 café\n"set" ', 5.0), ("undated", None)],
    )
    rfm_result = customer_data.store_rfm(spark, path, f"{folder}/rfm", column_mapping)
    assert (rfm_result.report, rfm_result.rows.collect()) == (
        {"row_count": 1, "unreadable_dates": 1},
        [(7, 1, 2, 5.0)],
    )


def test_infers_schema_of_nonstandard_subscriber_file(spark, folder):
    path = write_text(
        folder, "in.csv", "customer_id,seats,tier,churn\nA-1,3,gold,No\nB-2,,,Yes\n"
    )
    roles = (
        customer_data.inspect_subscribers(spark, path)
        .rows.orderBy("column_no")
        .collect()
    )
    assert [row.column_role for row in roles] == [
        "id",
        "numeric",
        "categorical",
        "label",
    ]
    with pytest.raises(
        SparkRuntimeException, match="customer_id is missing or not of type bigint"
    ):
        customer_data.store_clean_subscribers(spark, path, f"{folder}/clean")
    result = customer_data.store_clean_subscribers(
        spark, path, f"{folder}/clean", id_type="string"
    )
    assert_same_rows(
        result.rows, [("A-1", 3, "gold", "No"), ("B-2", None, None, "Yes")]
    )


def test_extracts_contain_lowest_ids_even_when_cap_exceeds_row_count(spark, folder):
    lines = [f"{exposure_id},{exposure_id},1,0" for exposure_id in (50, 3, 900, 7, 20)]
    path = write_text(
        folder, "in.csv", "\n".join(["exposure_id,f0,treatment,conversion", *lines])
    )
    result = customer_data.extract_first_exposures(
        spark, path, f"{folder}/out", [2, 100]
    )
    assert_same_rows(result.rows, [(2, 2, 7, 2, 0, 5.0), (100, 5, 900, 5, 0, 196.0)])
    assert_same_rows(
        spark.read.parquet(f"{folder}/out/row_cap=2"), [(3, 3.0, 1, 0), (7, 7.0, 1, 0)]
    )


def test_assigns_sequential_exposure_ids_when_missing(spark, folder):
    path = write_text(
        folder, "in.csv", "f0,treatment,conversion\n5,1,0\n5,1,0\nx,0,1\n"
    )
    result = customer_data.store_clean_exposures(spark, path, f"{folder}/clean")
    assert_same_rows(result.rows, [(1, 5.0, 1, 0), (2, 5.0, 1, 0), (3, 0.0, 0, 1)])


def test_export_is_sorted_and_preview_matches_first_rows(
    spark, data_dir, folder, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    users_path = table_path(data_dir, "scored_users")
    targeting.export_targets(
        spark,
        users_path,
        f"{folder}/list",
        f"{folder}/preview",
        50,
        ["Persuadable", "Lost Cause"],
    )
    exported_ids, preview_ids = (
        read_exported_user_ids(Path(folder, name)) for name in ("list", "preview")
    )
    audience_sql = f"FROM {shared_sql.RANKED_USERS} WHERE uplift_segment IN ('Persuadable', 'Lost Cause') ORDER BY place"
    expected_ids = run_sql(data_dir, audience_sql).df().user_id.tolist()
    assert exported_ids == expected_ids[: (len(expected_ids) + 1) // 2]
    assert preview_ids == exported_ids[:200]


def test_pipeline_resumes_after_missing_file_and_ranks_customers_in_all_sources(
    spark, tiny_dir, folder
):
    source_paths = {
        name: f"{folder}/{name}"
        for name in ("subscribers", "invoice_lines", "exposures")
    }
    forest_params = ForestParams(trees=3, depth=3, bins=16)
    model_params = {
        "churn": replace(CHURN_BOOSTING, trees=1, depth=2),
        "value": forest_params,
        "uplift": forest_params,
    }
    for name in ("subscribers", "exposures"):
        write_csv(read_table(spark, tiny_dir, name), source_paths[name])
    with pytest.raises(StepFailed, match="store_rfm"):
        targeting.run_targeting(
            spark, *source_paths.values(), f"{folder}/store", "run", **model_params
        )
    files_before_resume = set(Path(folder, "store").rglob("*.parquet"))

    write_csv(
        read_table(spark, tiny_dir, "invoice_lines"),
        source_paths["invoice_lines"],
        LATIN_1,
    )
    result = targeting.run_targeting(
        spark, *source_paths.values(), f"{folder}/store", "run", **model_params
    )
    assert files_before_resume < set(Path(folder, "store").rglob("*.parquet"))
    rows = result.rows.orderBy("target_rank").collect()
    assert_same_rows(
        [row[:1] for row in rows],
        run_sql(tiny_dir, shared_sql.TARGETABLE_CUSTOMERS).fetchall(),
    )
    assert rows == sorted(rows, key=lambda row: (-row.target_score, row.customer_id))
    targeted = [row for row in rows if row.targeted]
    assert targeted == rows[: (len(rows) + 4) // 5]
    ranking_report = result.report["steps"]["rank_customers"]
    assert ranking_report["expected_extra_revenue"] == pytest.approx(
        sum(row.clv * max(row.uplift, 0) for row in targeted)
    )
