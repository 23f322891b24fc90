"""Tests comparing MinHash estimates with exact Jaccard similarity."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    has_python_eval_or_shuffle,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from tillwise.llm.fingerprints import MinHasher, fingerprint_to_hex

pytestmark = pytest.mark.usefixtures("fully_optimized")


def jaccard(text_a: str, text_b: str) -> float:
    shingles_a, shingles_b = (
        set(zip(*[text.split()[start:] for start in range(5)]))
        for text in (text_a, text_b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, hasher: MinHasher, pairs: list[tuple]) -> list[float]:
    df = hasher.with_fingerprints(
        create_df(spark, "a string, b string", pairs), "a", "a"
    )
    df = hasher.with_fingerprints(df, "b", "b")
    return [
        value for (value,) in df.select(hasher.similarity(col("a"), col("b"))).collect()
    ]


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(bins=512, bits=1)])
def test_estimates_are_accurate_and_unbiased_even_with_mostly_empty_bins(spark, hasher):
    pairs = []
    for seed, length in enumerate([8, 12, 30, 100, 600] * 12):
        n_shared = length * (6 + seed % 4) // 10
        pairs.append(
            (
                " ".join(words(seed, length)),
                " ".join(words(seed, n_shared) + words(1000 + seed, length - n_shared)),
            )
        )
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, hasher, pairs), pairs)
    ]
    assert fmean(error**2 for error in errors) ** 0.5 < 0.05
    assert abs(fmean(errors)) < 0.02


def test_similarity_of_identical_unrelated_and_long_texts(spark):
    prefix = generate_text(1, 30_000)
    pairs = [
        ("A b\tc", "a b c "),
        (None, " "),
        (
            f"{prefix} {generate_text(2, 30_000)}",
            f"{prefix} {generate_text(3, 30_000)}",
        ),
    ]
    identical_sim, blank_sim, long_sim, *unrelated_sims = estimate_similarities(
        spark, MinHasher(), pairs + [(f"a{n}", f"b{n}") for n in range(40)]
    )
    assert (identical_sim, blank_sim) == (1, 1)
    assert long_sim == pytest.approx(1 / 3, abs=0.1)
    assert 0 == min(unrelated_sims) <= max(unrelated_sims) < 0.08


def test_handles_edge_case_rows_without_python_eval_or_shuffle(spark):
    docs = create_df_with_conflicting_columns(
        spark, [(None, None), (1, ""), (2, "one two"), (2, "one two")]
    )
    result_df = MinHasher().with_fingerprints(docs, output="score")
    null_hex, empty_hex, text_hex, duplicate_hex = [
        value
        for (value,) in result_df.select(fingerprint_to_hex(col("score"))).collect()
    ]
    assert null_hex == empty_hex != text_hex == duplicate_hex
    assert len(bytes.fromhex(text_hex)) == 128
    assert result_df.columns == docs.columns
    assert not has_python_eval_or_shuffle(result_df)
    assert MinHasher().with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_rejects_non_power_of_two_bins():
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(bins=100)
