"""Tests for the named corpus queries on the smallest test datasets, checked against reference implementations."""

import hashlib
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_jaccard_join import (
    brute_force_similar_pairs,
    reference_component_labels,
    shingles,
)
from tests.support import assert_same_rows, roc_auc
from tillwise.llm import queries


def column(sf_dir: str, table_name: str, col_name: str) -> dict:
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[col_name].to_pylist())))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, tiny_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in column(tiny_dir, "documents", "text").items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded.encode()),
            )
        )
    assert_same_rows(queries.token_digests(spark, tiny_dir), expected)


def test_near_duplicate_components(spark, tiny_dir):
    ids, texts = zip(*column(tiny_dir, "documents", "text").items())
    component_ids = [
        ids[label]
        for label in reference_component_labels(
            len(texts), brute_force_similar_pairs(texts)
        )
    ]
    shingle_counts = [len(shingles(text)) for text in texts]
    assert_same_rows(
        queries.near_duplicate_components(spark, tiny_dir),
        zip(ids, shingle_counts, component_ids),
    )


def test_benchmark_leaks(spark, data_dir):
    texts = column(data_dir, "documents", "text")
    items = column(data_dir, "benchmark", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert {
        row[:2] for row in queries.benchmark_leaks(spark, data_dir).collect()
    } == exact_matches


def test_document_languages(spark, tiny_dir):
    rows = queries.document_languages(spark, tiny_dir).collect()
    languages = column(tiny_dir, "documents", "lang")
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in languages
    }
    assert (
        sum(row.lang_pred != languages[row.doc_id] for row in rows if row.held_out) <= 1
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.document_toxicity, "toxic", 2, 4),
        (queries.document_quality, "quality", 0, 5),
    ],
)
def test_classifiers_on_held_out_labels(spark, data_dir, query, label, fold, folds):
    rows = query(spark, data_dir).collect()
    labels = column(data_dir, "labels", label)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    label_score_pairs = [
        (labels[row.doc_id], row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert roc_auc(*zip(*label_score_pairs)) > 0.9


def test_pseudonyms_use_key_from_session_config(spark, tiny_dir):
    with pytest.warns(UserWarning, match="not secret"):
        default_key_df = queries.pseudonymized_documents(spark, tiny_dir)
    spark.conf.set(queries.PSEUDONYM_KEY_SETTING, "made up for the test")
    custom_key_df = queries.pseudonymized_documents(spark, tiny_dir)
    spark.conf.unset(queries.PSEUDONYM_KEY_SETTING)
    texts = column(tiny_dir, "documents", "text")
    for default_row, custom_row in zip(
        default_key_df.collect(), custom_key_df.collect(), strict=True
    ):
        assert len({default_row.text, custom_row.text, texts[default_row.doc_id]}) == (
            3 if default_row.n_pseudonyms else 1
        )
        assert "example.com" not in default_row.text
