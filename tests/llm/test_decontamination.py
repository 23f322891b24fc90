"""Tests that decontamination detects injected benchmark items at any offset and keeps clean documents."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_words,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillwise.llm import simhash
from tillwise.llm.decontamination import Decontaminator

pytestmark = pytest.mark.usefixtures("fully_optimized")

ITEMS_SCHEMA = "item_id long, text string"


def reference_simhash(hashes: list[int]) -> int:
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def test_packed_counter_simhash_matches_reference_for_every_window(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)] + [-1] * 130
    single_window_col = simhash.simhash_at(col("words"), lit(5), lit(24))
    df = create_df(spark, "words array<long>", [(hashes,)])
    levels, single_window_hash = df.select(
        simhash.strided_simhashes(col("words"), simhash.WINDOW_SIZES), single_window_col
    ).first()
    assert single_window_hash == reference_simhash(hashes[5:29])
    for size, stride, actual in levels:
        assert actual == [
            reference_simhash(hashes[start : start + size])
            for start in range(0, 201 - size, stride)
        ]


@pytest.mark.parametrize("radius", [3, 7])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    evenly_spread_bits = [block * 16 + bit for bit in (0, 1) for block in range(4)][
        :radius
    ]
    masks = [
        sum(1 << bit for bit in bits)
        for bits in [
            evenly_spread_bits,
            *[rng.sample(range(63), radius) for _ in range(300)],
        ]
    ]
    df = create_df(
        spark,
        "a long, b long",
        [(value := -rng.getrandbits(63), value ^ mask) for mask in masks],
    )
    for keys_a, keys_b in df.select(
        *[simhash.block_keys(col(name), lit(12)) for name in "ab"]
    ).collect():
        assert {
            key ^ flip_mask
            for key in keys_a
            for flip_mask in simhash.block_flip_masks(radius)
        } & set(keys_b)


def test_detects_items_of_any_length_at_any_offset(spark):
    lengths = [2, 3, 5, 6, 11, 12, 15, 23, 24, 30, 48, 62, 96, 400]
    items = {
        length: " ".join(f"q{length}w{n}" for n in range(length)) for length in lengths
    }
    cases = [(length, offset) for length in lengths for offset in range(9)]
    texts = [
        f"{generate_text(offset, offset)} {items[length]} {generate_text(length, offset % 3 * 20)}"
        for length, offset in cases
    ]
    expected = [
        (n, length, 1.0, offset, offset + length)
        for n, (length, offset) in enumerate(cases)
    ]
    extra_matches = [(30, 1.0, 0, 30), (62, 53 / 58, 0, 62), (15, 1.0, 50_000, 50_015)]
    expected += [(n, *match) for n, match in enumerate(extra_matches, len(texts))]
    texts += [
        items[30].upper().replace(" ", "!!\n"),
        replace_words(items[62], 40),
        f"{generate_text(1, 50_000)} {items[15]}",
    ]
    reversed_item = " ".join(items[30].split()[::-1])
    partial_item = " ".join(items[62].split()[:40])
    texts += [
        reversed_item,
        f"{generate_text(2, 8)} {partial_item} {generate_text(3, 40)}",
        generate_text(4, 500),
        "",
        None,
    ]
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [*items.items(), (15, items[15]), (0, None), (1, "?!")]
    )
    assert_same_rows(
        Decontaminator().matches(create_documents_df(spark, texts), benchmark), expected
    )


def test_detects_items_after_any_single_word_substitution_insertion_or_deletion(spark):
    items = {
        length: [f"q{length}w{n}" for n in range(length)] for length in (28, 48, 96)
    }
    cases = [
        (
            length,
            " ".join(
                [
                    generate_text(pos, pos % 17),
                    *item[:pos],
                    *replacement,
                    *item[pos + 1 :],
                    generate_text(length, 20),
                ]
            ),
        )
        for length, item in items.items()
        for pos in range(length)
        for replacement in (["changed"], ["added", item[pos]], [])
    ]
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(length, " ".join(item)) for length, item in items.items()],
    )
    matches_df = Decontaminator().matches(
        create_documents_df(spark, [text for _, text in cases]), benchmark
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), enumerate(length for length, _ in cases)
    )


def test_clean_keeps_edge_case_rows_and_instruction_only_overlaps(spark, monkeypatch):
    monkeypatch.setattr("tillwise.llm.frames.BROADCAST_ROWS", 0)
    instruction = generate_text(1, 40)
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(None, f"{instruction} {generate_text(seed, 8)}") for seed in range(10, 40)],
    )
    contaminated_rows = [
        (None, f"{generate_text(2, 9)} {instruction} {generate_text(10, 8)}")
    ] * 2
    clean_rows = [
        (1, f"{instruction} {generate_text(3, 8)}"),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    cleaned_df = Decontaminator(index_rows=1_000).clean(
        create_df_with_conflicting_columns(spark, contaminated_rows + clean_rows),
        benchmark,
    )
    assert_same_rows(cleaned_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        Decontaminator()
        .matches(
            create_documents_df(spark, ["some text"]),
            create_df(spark, ITEMS_SCHEMA, []),
        )
        .collect()
        == []
    )
