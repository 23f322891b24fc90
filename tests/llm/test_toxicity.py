"""Insults, made up for the tests, are planted in single sentences and learned from document labels alone."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from tillwise.llm.toxicity import ToxicityModel


def generate_toxic_sentence(seed: int) -> str:
    return f"You Grobnix{words(seed, 1)[0]}, you!"


def text(seed: int) -> str:
    """Generate a document that contains a toxic sentence when ``seed`` is a multiple of 4."""
    return f"{generate_text(seed, 8 * (1 + seed % 7))} {generate_toxic_sentence(seed) * (seed % 4 == 0)}\n{generate_text(-seed - 1, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (200, 0),
        (201, None),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, [*map(text, range(200)), None, "unlabelled"])
    return ToxicityModel.fit(
        docs_df, create_df(spark, "doc_id long, toxic int", labels)
    )


def test_classifies_holdout_documents_and_locates_toxic_sentences(spark, model):
    seeds = range(1_000, 1_100)
    for seed, row in zip(
        seeds,
        model.score(
            create_documents_df(spark, [f"🎁 {text(seed)}" for seed in seeds])
        ).collect(),
    ):
        assert row.predicted == (seed % 4 == 0)
        assert [row.text[start:end] for start, end, _ in row.sentences] == [
            generate_toxic_sentence(seed)
        ] * row.predicted


def test_document_score_is_noisy_or_of_sentence_scores(model):
    scaled_model = ToxicityModel(model.features, model.weights * 0.6, model.leak)
    (result,) = scaled_model.assess(
        pa.array(
            [
                f"{generate_toxic_sentence(1)} Fine. {generate_toxic_sentence(2)}\n{generate_toxic_sentence(3)}"
            ]
        ),
        0.01,
    ).to_pylist()
    p_non_toxic = math.prod(1 - sentence["score"] for sentence in result["sentences"])
    assert len(result["sentences"]) == 3
    assert result["score"] == pytest.approx(1 - p_non_toxic, abs=0.005)


def test_score_handles_null_empty_duplicate_and_long_documents(spark, model):
    long_text = generate_text(1, 150_000)
    rows = [
        (0, None),
        (1, ""),
        (None, generate_toxic_sentence(1)),
        (None, generate_toxic_sentence(1)),
        (2, long_text),
        (3, f"{long_text}\n{generate_toxic_sentence(2)}"),
    ]
    result = (
        model.score(create_df_with_conflicting_columns(spark, rows))
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in result] == [0, 0, 1, 1, 0, 1]
    assert 0 < result[0].score == result[1].score < 0.05
    assert result[2] == result[3]
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[], ["all is well", ""]])
def test_model_trained_without_toxic_examples_scores_low(texts):
    no_positives_model = ToxicityModel.fit_texts(
        pa.array(texts, pa.string()), np.zeros(len(texts))
    )
    assert (
        no_positives_model.assess(pa.array([generate_toxic_sentence(1)]), 0.3)[0][
            "score"
        ].as_py()
        < 0.05
    )
