"""The quality classifier on prose and on junk that is made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_ordered_column,
    generate_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from tillwise.llm.quality import Network, QualityModel, fit_temperature
from tillwise.llm.training import SampleLimit, collect_labelled_sample, sigmoid

LABELS_SCHEMA = "doc_id long, quality int"
PETS = "cat dog rat hen pig owl".split()
DRINKS = "tea gin rum ale wine beer".split()
PHRASES = [f"my {pet} sleeps" for pet in PETS] + [
    f"strong {drink} helps" for drink in DRINKS
]


def text(seed: int) -> str:
    """Generate prose for odd seeds and one of three kinds of low-quality text for even seeds."""
    base_words = words(seed, 40 + seed % 50)
    low_quality_texts = [
        " | ".join(base_words),
        "!! ".join(base_words).upper(),
        " ".join(word for word in base_words[:4] for _ in range(20)),
    ]
    return (
        generate_text(seed, 10 + seed % 80) if seed % 2 else low_quality_texts[seed % 3]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 2) for n in range(300)] + [(1, 1), (None, 0), (300, None)]
    docs = create_documents_df(spark, [*map(text, range(300)), None, *PHRASES * 9])
    return QualityModel.fit(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_classifies_held_out_documents(spark, model):
    seeds = range(1_000, 1_120)
    assert collect_ordered_column(
        model.score(create_documents_df(spark, list(map(text, seeds)))), "predicted"
    ) == [seed % 2 for seed in seeds]


def test_words_in_similar_contexts_have_similar_embeddings(model):
    pet_vectors, drink_vectors = (
        model.vectors.of_words(pa.array(category)) for category in (PETS, DRINKS)
    )
    assert (pet_vectors[:3] @ pet_vectors[3:].T).mean() > (
        pet_vectors @ drink_vectors.T
    ).mean() + 0.05


def test_chunked_pooling_matches_single_pass_pooling(model):
    doc_words = words(1, 10_000)
    vectors = model.vectors.of_words(pa.array(doc_words)).astype(float)
    mean = vectors.mean(axis=0)
    adjacent_similarity = (vectors[:-1] * vectors[1:]).sum(axis=1).mean()
    (pooled,) = model.vectors.pooled(pa.array([" ".join(doc_words)]))
    assert pooled == pytest.approx(
        [*mean, np.linalg.norm(mean), adjacent_similarity], abs=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    low_quality_with_prose_prefix = (
        generate_text(1, 2_000) + " " + " | ".join(words(2, 100_000))
    )
    docs = create_df_with_conflicting_columns(
        spark,
        [
            (0, None),
            (1, ""),
            *[(None, text(1))] * 2,
            (2, low_quality_with_prose_prefix),
        ],
    )
    null_row, empty_row, *other_rows = model.score(docs).drop("text").collect()
    assert 0 <= null_row.score == empty_row.score <= 1
    assert [row.predicted for row in other_rows] == [1, 1, 0]
    assert [
        row.score for row in model.keep_good(docs).filter("text != ''").collect()
    ] == ["score"] * 2
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([1, 1, 1], 4 / 5), ([0], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(labels, share):
    network = Network.fit(np.ones((len(labels), 4)), np.array(labels, float))
    assert sigmoid(network.logits(np.eye(4))) == pytest.approx([share] * 4)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [generate_text(n, 10) for n in range(50)] + [generate_text(1, 500)]
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(51)])
    limit = SampleLimit(rows=20, text_bytes=600)
    input_dfs = docs, docs.repartition(3)
    sample, repartitioned_sample = (
        collect_labelled_sample(df, labels, "quality", limit, "doc_id", "text")[0]
        for df in input_dfs
    )
    assert sample == repartitioned_sample
    assert 500 < len("".join(sample.to_pylist())) <= 600
