"""Each stage's decision takes effect in the whole pipeline. The personal data is made up for the test."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_words, generate_text, words
from tests.support import create_arrow_table, assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, pseudonyms string, score string, digest string"
BENCHMARK_ITEM = generate_text(900, 40)

pytestmark = pytest.mark.filterwarnings("ignore:.*not secret")


def write_input_tables(
    input_dir, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    pq.write_table(
        create_arrow_table(
            DOCUMENTS_SCHEMA, [(*row, None, "p", "s", "d") for row in doc_rows]
        ),
        input_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", label_rows),
        input_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, BENCHMARK_ITEM)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_pipeline_filters_deduplicates_decontaminates_pseudonymizes_and_tokenizes(
    spark, tmp_path
):
    labelled_rows = [
        (n, generate_text(n, 60) if n % 2 else " | ".join(words(n, 60)))
        for n in range(80)
    ]
    dropped_rows = [
        (100, generate_text(1, 60)),
        (101, replace_words(generate_text(3, 60), 59)),
        (5, generate_text(5, 60)),
        (102, f"{generate_text(102, 32)} {BENCHMARK_ITEM}"),
    ]
    retained_rows = [
        (200, f"{generate_text(200, 60)} 078-05-1120"),
        (201, generate_text(201, 30_000)),
        (None, generate_text(202, 60)),
    ]
    input_dir = write_input_tables(
        tmp_path,
        labelled_rows + dropped_rows + retained_rows,
        [(n, n % 2) for n, _ in labelled_rows],
    )
    rows = corpus_pipeline.run(spark, input_dir).collect()
    texts = {row.doc_id: row.text for row in rows}
    expected = {n: text for n, text in labelled_rows if n % 2} | dict(retained_rows)
    assert len(rows) == len(expected)
    assert [n for n in expected if texts[n] != expected[n]] == [200]
    assert texts[200].startswith(generate_text(200, 60))
    assert {row[2:6] for row in rows} == {(None, "p", "s", "d")}
    assert all(
        row.n_tokens == len(row.token_ids) >= len((row.text or "").split())
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_treats_null_text_as_empty(spark, tmp_path, name, stage):
    input_dir = write_input_tables(
        tmp_path, [(1, None), (1, None), (2, ""), (None, None)], [(2, 1)]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert_same_rows(stage(spark, docs, input_dir).select(docs.columns), docs)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "pseudonyms",
        "score",
        "digest",
        "token_ids",
        "n_tokens",
    ]
    assert result.collect() == []
