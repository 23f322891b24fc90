"""Hand-written CSV files lose and change nothing unnoticed. Their damaged lines are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, create_df, write_text
from tillwise.functions.parsing import parse_integer
from tillwise.jobs import customer_data
from tillwise.sources.csv_files import read_csv

INVOICE_HEADER = "invoice,description,quantity,invoice_date,price,customer_id\n"


def test_parse_integer_handles_numeric_formats_without_precision_loss(spark):
    valid = ["13085.0", " 2 ", "+7.", "-0.0", ".0", "1.5e3", "1200E-2", "0e99"]
    valid += ["9223372036854775807.00", "-9.007199254740993e15"]
    invalid = [
        "11.5",
        "1.0000000000000000000001",
        "9223372036854775808",
        "1e19",
        "1e-99999999999",
        "1,0",
        "",
        ".",
        None,
    ]
    parsed = (
        create_df(spark, "text string", zip(valid + invalid))
        .select(parse_integer("text"))
        .collect()
    )
    assert [number for (number,) in parsed] == [
        int(Decimal(text)) for text in valid
    ] + [None] * len(invalid)


def test_rfm_includes_purchases_with_padded_or_decimal_integers(spark, folder):
    raw_values = [("2", "13085.0"), ("2.0", "2"), (" 2", "3"), ("2", " 4"), ("2", "5")]
    lines = "".join(
        f"1,,{quantity},2024-01-01 10:00:00,1.5,{customer_id}\n"
        for quantity, customer_id in raw_values
    )
    rfm = customer_data.store_rfm(
        spark, write_text(folder, "in.csv", INVOICE_HEADER + lines), f"{folder}/rfm"
    )
    assert_same_rows(
        rfm.rows, [(customer_id, 1, 1, 3.0) for customer_id in (13085, 2, 3, 4, 5)]
    )


@pytest.mark.parametrize(
    ("line", "problem"),
    [("1,,two,,1.5,7", "quantity .*: two"), ("1,,2,,1.5", "of fields")],
)
def test_malformed_purchase_fails_job(spark, folder, line, problem):
    with pytest.raises(SparkRuntimeException, match=problem):
        customer_data.store_rfm(
            spark, write_text(folder, "in.csv", INVOICE_HEADER + line), f"{folder}/rfm"
        )


@pytest.mark.parametrize("one_line_records", [False, True])
def test_wrong_field_count_is_detected_despite_column_pruning(
    spark, folder, one_line_records
):
    path = write_text(
        folder, "in.csv", "order_date,sales_amount,note\n01-01-2024,1,234.50,x\n"
    )
    with pytest.raises(
        SparkRuntimeException, match="number of fields: 01-01-2024,1,234.50,x"
    ):
        df = read_csv(spark, path, one_line_records=one_line_records)
        df.filter("sales_amount != '1'").select("order_date").collect()


def test_invoice_ingestion_accepts_or_rejects_every_record(spark, folder):
    lines = [
        "1,café, 3,,1.5,13085.0",
        "2,,11.5,,1.5,7",
        '3,"two\n""lines""",13,,1.5,7,x',
        "4,,17,,1.5",
        "5,,1,,NaN,7",
    ]
    path = write_text(folder, "in.csv", INVOICE_HEADER + "\n".join(lines), "latin-1")
    result = customer_data.take_in_invoice_lines(spark, path, f"{folder}/out")
    assert result.report == {
        "delivered": 5,
        "accepted": 1,
        "rejected": 4,
        "ok": 1,
        "bad_number": 2,
        "bad_shape": 2,
    }
    accepted, *rejected = result.rows.orderBy("invoice").collect()
    assert (*accepted[:6], accepted.delivered.quantity) == (
        "1",
        "café",
        3,
        None,
        1.5,
        13085,
        " 3",
    )
    assert [row.raw_line for row in rejected] == lines[1:]
    assert {(row.quantity, row.customer_id) for row in rejected} == {(None, None)}


def test_single_file_is_split_into_partitions_and_numbered_in_file_order(
    spark, folder, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = "".join(f'{n // 2},"a,""b""",1,\n' for n in range(900))
    path = write_text(folder, "in.csv", "f0,note,treatment,conversion\n" + lines)
    unsplit_df, split_df = (
        read_csv(spark, path, one_line_records=enabled) for enabled in (False, True)
    )
    assert 1 == unsplit_df.rdd.getNumPartitions() < split_df.rdd.getNumPartitions()
    assert split_df.collect() == unsplit_df.collect()
    result = customer_data.import_experiment_log(
        spark, path, f"{folder}/out", one_line_records=True
    )
    assert result.report == {"row_count": 900}
    assert_same_rows(result.rows, [(n + 1, float(n // 2), 1, None) for n in range(900)])


def test_extract_parses_input_once(spark, folder, monkeypatch):
    path = write_text(
        folder, "in.csv", "exposure_id,f0,treatment,conversion\n2,1,1,0\n1,1,1,0\n"
    )
    original_write_table = customer_data.write_table

    def write_then_corrupt_input(df, output_path):
        written_df = original_write_table(df, output_path)
        write_text(folder, "in.csv", "spoiled")
        return written_df

    monkeypatch.setattr(customer_data, "write_table", write_then_corrupt_input)
    result = customer_data.extract_first_exposures(
        spark, path, f"{folder}/out", [1, 5], one_line_records=True
    )
    assert_same_rows(
        result.rows.select("row_cap", "last_exposure_id"), [(1, 1), (5, 2)]
    )
