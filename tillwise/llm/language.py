"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored
by the mean log frequency of its character n-grams, using the longest n-gram length that has a match. Each text is
assigned the language with the highest total score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillwise.llm import chunks
from tillwise.llm.chunks import Tokens
from tillwise.llm.frames import broadcast_if_small, text_or_empty, with_struct_fields
from tillwise.llm.shipping import ship_library
from tillwise.scratch import materialize

UNDETERMINED = "und"

# Backoff level for whole words. All other levels are identified by their n-gram length.
_WORD_LEVEL = 0


@dataclass(frozen=True)
class LanguageModel:
    """Holds the sorted feature hashes and their per-language log frequencies for each level, in backoff order."""

    languages: list[str]
    levels: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lang_col: str = "lang",
        text_col: str = "text",
        longest_ngram: int = 5,
        min_share: float = 5e-6,
        max_cells: int = 50_000_000,
    ) -> "LanguageModel":
        """Fit on word and n-gram counts from the full text of every labelled row. Duplicate rows are all counted.

        Each language keeps the features with a relative frequency of at least ``min_share`` within their level, so at
        most ``1 / min_share`` per level regardless of corpus size. Raises ``ValueError`` if the number of features
        times the number of languages exceeds ``max_cells``.
        """
        ship_library(docs.sparkSession)
        labelled = (
            docs.select(col(lang_col).cast("string"), text_or_empty(text_col))
            .toDF("lang", "text")
            .dropna()
        )
        word_counts = labelled.mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        backoff_order = [_WORD_LEVEL, *range(longest_ngram, 0, -1)]
        feature_counts = word_counts.mapInArrow(
            partial(_count_features, backoff_order),
            "lang string, level int, feature long, n long",
        )
        feature_counts = materialize(
            feature_counts.groupBy("lang", "level", "feature").agg(
                F.sum("n").alias("n")
            )
        )
        totals = materialize(
            feature_counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
        )
        frequencies = feature_counts.join(
            broadcast_if_small(totals), ["lang", "level"]
        ).withColumn("share", expr("n / total"))
        frequent_features = frequencies.filter(col("share") >= min_share).select(
            "lang", "level", "feature", "share"
        )
        cells = frequent_features.select(count("*") * count_distinct("lang")).first()[0]
        if cells > max_cells:
            raise ValueError(
                f"The model would have up to {cells} cells; raise min_share or max_cells"
            )
        return cls._of_shares(
            frequent_features.toArrow(), backoff_order, unseen=math.log(min_share / 10)
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` (a confidence from 0 to 1), computed independently from each full text.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order. Duplicate rows are preserved and empty input gives empty
        output. Other columns pass through unchanged, including nulls; existing output columns are overwritten.
        """
        prediction = chunks.apply_chunked_udf(
            LanguageModel.identify,
            self,
            text_or_empty(text_col),
            "lang_pred string, score double",
        )
        return with_struct_fields(docs, prediction)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a (lang_pred, score) struct for each text in a chunk."""
        tokens = Tokens.between_spaces(texts)
        words = _extract_words(tokens.vocabulary)
        scores = np.column_stack(
            [np.ones(len(words.vocabulary)), self.word_scores(words.vocabulary)]
        )
        sums = tokens.sums(words.sums(scores))
        is_scorable = (sums[:, 0] > 0) & bool(self.languages)
        lang_indices = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if is_scorable.any():
            # Words in a text are strongly correlated, so divide the total score by the square root of the word count.
            logits = sums[is_scorable, 1:] / np.sqrt(sums[is_scorable, :1])
            lang_indices[is_scorable] = logits.argmax(axis=1)
            confidence[is_scorable] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return chunks.to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=confidence,
        )

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency per language at the first backoff level with a match, or 0 if none has one."""
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for level, (feature_hashes, log_freqs) in self.levels.items():
            word_indices, features = _extract_features(words.take(unscored), level)
            found, row_indices = chunks.lookup_hashes(feature_hashes, features)
            hits = np.bincount(word_indices[found], minlength=len(unscored))
            scores[unscored] = (
                chunks.sum_by_group(
                    word_indices[found], log_freqs, row_indices, len(unscored)
                )
                / np.maximum(hits, 1)[:, None]
            )
            unscored = unscored[hits == 0]
        return scores

    @classmethod
    def _of_shares(
        cls, frequencies: pa.Table, backoff_order: list[int], unseen: float
    ) -> "LanguageModel":
        languages = sorted(frequencies["lang"].unique().to_pylist())
        levels = {}
        for level in backoff_order:
            level_freqs = frequencies.filter(pc.field("level") == level)
            feature_hashes, row_indices = np.unique(
                level_freqs["feature"].to_numpy().view(np.uint64), return_inverse=True
            )
            lang_indices = pc.index_in(
                level_freqs["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            log_freqs = np.full(
                (len(feature_hashes), len(languages)), unseen, np.float32
            )
            log_freqs[row_indices, lang_indices] = np.log(
                level_freqs["share"].to_numpy()
            )
            levels[level] = feature_hashes, log_freqs
        return cls(languages, levels)


def _extract_words(tokens: pa.Array) -> Tokens:
    """Split each token into lowercased words. A word is a letter followed by any letters and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^\pM\PL*|[^\pL\pM]\PL*", " "
    )
    return Tokens.between_spaces(normalized)


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    if level == _WORD_LEVEL:
        return np.arange(len(words)), chunks.string_hashes(words)
    return chunks.character_ngrams(words, level)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for chunk in chunks.iter_chunks(by_language):
        tokens = Tokens.between_spaces(chunk["text"])
        words = _extract_words(tokens.vocabulary)
        token_counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
        word_counts = np.bincount(
            words.ids, token_counts[words.owners], len(words.vocabulary)
        ).astype(np.int64)
        lang = pa.repeat(chunk["lang"][0], len(word_counts))
        yield pa.record_batch(
            {"lang": lang, "word": words.vocabulary, "n": word_counts}
        ).filter(pa.array(word_counts > 0))


def _count_features(
    levels: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks.iter_chunks(batches, "word"):
        for level in levels:
            word_indices, features = _extract_features(chunk["word"], level)
            columns = (
                chunk["lang"].take(word_indices),
                np.full(len(word_indices), level, np.int32),
                features.view(np.int64),
            )
            yield pa.record_batch(
                [*columns, chunk["n"].take(word_indices)],
                ["lang", "level", "feature", "n"],
            )
