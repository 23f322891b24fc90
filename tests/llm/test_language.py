"""Tests for language identification, using synthetic languages."""

import math

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_ordered_column,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import create_df
from tillwise.llm.language import LanguageModel

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi ne su ra".split(),
    "bb": "ka lo tsch ung ei ä".split(),
    "cc": "да не ми ло ру ка".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    tied_rows = [("tie1", "qq qq qq Wxyz"), ("tie2", "qq, qq; QQ 4wxyz")]
    return LanguageModel.fit(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, *tied_rows, (None, "zzz"), ("empty", None), ("digits", "42")],
        )
    )


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [
        (lang, generate_text(seed, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 130)
    ]
    assert collect_ordered_column(
        model.predict(create_documents_df(spark, [text for _, text in cases])),
        "lang_pred",
    ) == [c[0] for c in cases]
    assert model.languages == ["aa", "bb", "cc", "tie1", "tie2"]


def test_scoring_backs_off_from_words_to_longest_known_ngrams(model):
    word_score, fivegram_score, bigram_score = model.word_scores(
        pa.array(["qq", "wxyzw", "qw"])
    )[:, model.languages.index("tie1")]
    assert word_score == pytest.approx(math.log(3 / 4))
    assert fivegram_score == pytest.approx(math.log(1 / 2))
    assert bigram_score == pytest.approx(math.log(3 / 14))


def test_predict_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        generate_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["cc"])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! \u0301"),
        (None, "qq"),
        (None, "qq"),
        (3, mixed_language_text),
        (4, "漢字"),
    ]
    result = model.predict(create_df_with_conflicting_columns(spark, rows)).collect()
    assert [row.lang_pred for row in result[:-1]] == [
        "und",
        "und",
        "und",
        "tie1",
        "tie1",
        "cc",
    ]
    assert [row.score for row in result[:-1]] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1], abs=1e-3
    )
    assert result[-1].lang_pred in model.languages
    assert {row.record for row in result} == {"record"}
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_empty_model_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, []))
    assert empty_model.identify(pa.array(["some words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]


def test_fit_rejects_model_exceeding_max_cells(spark):
    with pytest.raises(ValueError, match="max_cells"):
        LanguageModel.fit(
            create_df(spark, LABELLED_SCHEMA, [("aa", "several words")]), max_cells=5
        )
