"""Tests for the sketch-based Jaccard join, using a brute-force all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_words,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillwise.llm import tiles
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import JaccardJoin
from tillwise.llm.parity import JaccardThreshold, bit_sketch


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts: list[str | None]) -> list[tuple[int, int, float]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def reference_component_labels(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst, *_ in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def build_edge_case_texts() -> list[str | None]:
    """Build texts that exercise the join's edge cases.

    Covers variants near the similarity threshold, a transitive chain, texts with a shared passage, pairs exactly at the
    threshold across a band boundary, and null, blank, short and very long texts.
    """
    rng = random.Random(3)
    base = generate_text(1, 90)
    passage = generate_text(2, 50)
    chain_words = [f"w{n}" for n in range(200)]
    variants = [
        replace_words(
            base, *rng.sample(range(90), rng.randint(1, 4)), mark=rng.choice("xyz")
        )
        for _ in range(60)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 7)]
    shared_passage_texts = [
        f"{generate_text(100 + n, 1 + n)} {passage}" for n in range(25)
    ]
    boundary_texts = [
        generate_text(4, 4 + 63),
        generate_text(4, 4 + 84),
        generate_text(5, 4 + 62),
        generate_text(5, 4 + 83),
    ]
    short_texts = ["A b", "a\tB\n", "É", "é", "a b", "x " * 50, "x " * 5, "", None, " "]
    texts = [
        *variants,
        *chain,
        *shared_passage_texts,
        *boundary_texts,
        *short_texts,
        generate_text(6, 20_000),
        replace_words(generate_text(6, 20_000), 5),
        generate_text(7, 300),
    ]
    rng.shuffle(texts)
    return list(dict.fromkeys(texts))


def test_components_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.llm.frames.BROADCAST_ROWS", 0)
    texts = build_edge_case_texts() + build_edge_case_texts()[:30] + [""]
    expected = zip(
        range(len(texts)),
        map(len, map(shingles, texts)),
        reference_component_labels(len(texts), brute_force_similar_pairs(texts)),
    )
    assert_same_rows(
        JaccardJoin(tile_load=1_500).components(create_documents_df(spark, texts)),
        expected,
    )


def test_returns_each_similar_pair_of_representatives_once(spark):
    texts = [text for text in build_edge_case_texts() if text is not None]
    duplicated_df = create_documents_df(spark, texts * 2)
    assert_same_rows(
        JaccardJoin(tile_load=5_000).pairs(duplicated_df),
        brute_force_similar_pairs(texts),
    )
    assert_same_rows(
        JaccardJoin.representatives(duplicated_df),
        [(n, n % len(texts)) for n in range(2 * len(texts))],
    )


def test_avoids_all_pairs_comparison_for_dissimilar_pages_sharing_a_template(
    spark, monkeypatch
):
    tile_assignments = []
    original_covering_tiles = tiles.covering_tiles
    monkeypatch.setattr(
        tiles,
        "covering_tiles",
        lambda *args: tile_assignments.append(original_covering_tiles(*args))
        or tile_assignments[-1],
    )
    pages = create_documents_df(
        spark,
        [f"{generate_text(n + 1, 20)} {generate_text(0, 80)}" for n in range(300)],
    )
    assert_same_rows(
        JaccardJoin(tile_load=1_500).components(pages), [(n, 96, n) for n in range(300)]
    )
    # The pages span 70 partitions, so an all-pairs comparison would replicate each page to at least 69 tiles.
    assert 0 < tile_assignments[0].count() < 7 * 300


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    duplicate_rows = [
        (7, text),
        (None, text),
        (3, replace_words(text, 50)),
        (None, other_text),
    ]
    expected_rows = [
        (3, replace_words(text, 50)),
        (None, other_text),
        (3, generate_text(3, 100)),
        (8, None),
        (8, None),
        (9, ""),
    ]
    result = JaccardJoin().keep_one(
        create_df_with_conflicting_columns(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows])


@settings(deadline=None)
@given(
    st.integers(1, 400),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([30, 75, 90, 100]),
    st.integers(0),
)
def test_sketch_filters_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, percent, seed
):
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_left_only + n_right_only, dtype=np.uint64
    )
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    threshold = JaccardThreshold(percent)
    assert (
        np.bitwise_count(bit_sketch(left, 3) ^ bit_sketch(right, 3)).sum()
        <= n_left_only + n_right_only
    )
    is_similar = 100 * n_shared >= percent * len(hashes)
    assert is_similar == (
        n_left_only + n_right_only <= threshold.max_difference(len(left), len(right))
    )
    if is_similar:
        band = threshold.bands(max(len(left), len(right)))[0]
        left_keys, right_keys = (
            set(threshold.block_keys(side, band, 1.0)) for side in (left, right)
        )
        assert band in threshold.bands(min(len(left), len(right)))
        assert left_keys & right_keys
        assert len(left_keys - right_keys) <= threshold.allowance(len(left), band) + (
            band in left_keys
        )


def test_sql_bounds_match_python_bounds(spark):
    threshold = JaccardThreshold(75)
    cases = [
        (size, band)
        for size in [*range(1, 300), 2**29, 2**29 + 1]
        for band in threshold.bands(size)
    ]
    sketches_df = create_df(spark, "size long, band int", cases)
    bounds_df = sketches_df.select(
        threshold.allowance_column(), threshold.band_count_column()
    )
    assert bounds_df.collect() == [
        (threshold.allowance(*case), len(threshold.bands(case[0]))) for case in cases
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(20)] + [(50, n) for n in range(30, 70)] + [(80, 80)]
    )
    labels = dict(
        connected_components(create_df(spark, "one long, other long", edges)).collect()
    )
    path_labels, star_labels, singleton_labels = (
        {labels.get(node, node) for node in nodes}
        for nodes in (range(21), range(30, 70), [80])
    )
    assert len(path_labels) == len(star_labels) == 1
    assert len(path_labels | star_labels | singleton_labels) == 3
