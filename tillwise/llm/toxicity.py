"""Toxicity classifier that uses multiple-instance learning to locate toxic sentences from document-level labels.

Each sentence is scored by a logistic model over its distinct words and their character n-grams, and a document is
toxic if any of its sentences is (noisy-OR). Training maximises the likelihood of the document labels directly. Only
features overrepresented in toxic documents get a weight, and weights are non-negative, so benign words can neither
accumulate into a positive prediction nor cancel out toxic ones.
"""

import re
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm import chunks
from tillwise.llm.chunks import Tokens
from tillwise.llm.frames import text_or_empty, with_struct_fields
from tillwise.llm.training import (
    SampleLimit,
    minimize_with_adam,
    collect_labelled_sample,
    sigmoid,
)

_NGRAM_LENGTHS = (4, 5, 6, 7)
_TOKEN = re.compile(r"\S+", re.ASCII)
_SENTENCE_END_PATTERN = r"""[.!?。！？]["'”»)\]]*$"""
_SENTENCE_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
)
_RESULT_SCHEMA = (
    "score double, sentences array<struct<start:bigint,end:bigint,score:double>>"
)
# Log odds of a sentence with no weighted features. Such sentences do not contribute to the document score.
_NON_TOXIC_LOGIT = -6.0
_NON_TOXIC_HAZARD = np.logaddexp(0, _NON_TOXIC_LOGIT)
# A feature is a candidate if its frequency ratio between toxic and non-toxic texts exceeds this value.
_MIN_EXCESS = 3
_PENALTY = 20
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their weights, and the noisy-OR leak (the baseline hazard not explained by any sentence)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        sample_limit: SampleLimit = SampleLimit(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit on a labelled sample capped by ``sample_limit``. Null labels and ids are ignored; duplicates count once.

        Unless both classes are present, no features are learned and every text gets the same score, which is near 0
        if there are no positive labels.
        """
        return cls.fit_texts(
            *collect_labelled_sample(
                docs, labels, label_col, sample_limit, id_col, text_col
            )
        )

    @classmethod
    def fit_texts(
        cls, texts: pa.Array, labels: np.ndarray, max_features: int = 4_000
    ) -> "ToxicityModel":
        """Fit weights for the ``max_features`` features most associated with the positive class.

        Features with a weaker association get a stronger L2 penalty.
        """
        features, llr_scores = _select_toxic_features(texts, labels, max_features)
        evidence = _Evidence.stacked(
            [
                _Evidence.of(texts[chunk_slice], features)
                for chunk_slice in _get_chunk_slices(texts)
            ]
        )
        step_counter = count(1)

        def compute_gradients(
            weights: np.ndarray, log_leak: np.ndarray
        ) -> list[np.ndarray]:
            logits = evidence.logits(weights)
            leak = np.exp(log_leak + _NON_TOXIC_LOGIT)
            hazards = leak + evidence.hazards(logits)
            hazard_grad = 1 + labels / np.expm1(-hazards)
            # Warm up the penalty gradually, since the likelihood gradient of a near-zero weight is too small to offset it.
            penalty_grad = (
                _PENALTY
                * weights
                * (min(1, 2 * next(step_counter) / _TRAINING_STEPS) / llr_scores) ** 3
            )
            return [
                evidence.by_feature(hazard_grad[evidence.docs] * sigmoid(logits))
                + penalty_grad,
                hazard_grad.sum() * leak,
            ]

        weights, log_leak = minimize_with_adam(
            [np.zeros(len(features)), np.full(1, 3.0)],
            compute_gradients,
            _TRAINING_STEPS,
            rate=0.15,
            floor=0,
        )
        return cls(
            features[weights > 0],
            weights[weights > 0],
            float(np.exp(log_leak[0] + _NON_TOXIC_LOGIT)),
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add ``score``, ``sentences`` and ``predicted`` columns, computed independently from each full text.

        ``predicted`` is 1 if ``score >= threshold``. ``sentences`` lists the (start, end, score) of each sentence that
        reaches the threshold, with offsets in code points. If only the combined score reaches it, the first
        highest-scoring sentence is returned instead.

        Null and empty texts get the minimum score. Duplicate rows are preserved and empty input yields empty output.
        Other columns pass through, including nulls; existing columns with an output name are overwritten.
        """
        scored_df = with_struct_fields(
            docs,
            chunks.apply_chunked_udf(
                _score_chunk, (self, threshold), text_or_empty(text_col), _RESULT_SCHEMA
            ),
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return a (score, sentences) struct for each text in a chunk."""
        evidence = _Evidence.of(texts, self.features)
        logits = evidence.logits(self.weights)
        scores = -np.expm1(-self.leak - evidence.hazards(logits))
        sentence_scores = sigmoid(logits)
        doc_offsets = np.searchsorted(evidence.docs, np.arange(len(texts) + 1))
        toxic_spans = [[] for _ in scores]
        for doc_idx in np.flatnonzero(
            (scores >= threshold) & (np.diff(doc_offsets) > 0)
        ):
            token_spans = [
                token.span() for token in _TOKEN.finditer(texts[doc_idx].as_py())
            ]
            doc_sentences = np.arange(doc_offsets[doc_idx], doc_offsets[doc_idx + 1])
            for sentence_idx in doc_sentences[
                sentence_scores[doc_sentences]
                >= min(threshold, sentence_scores[doc_sentences].max())
            ]:
                first_token, last_token = evidence.token_ranges[sentence_idx]
                toxic_spans[doc_idx].append(
                    (
                        token_spans[first_token][0],
                        token_spans[last_token][1],
                        sentence_scores[sentence_idx],
                    )
                )
        return chunks.to_struct_array(
            score=scores.round(9),
            sentences=pa.array(toxic_spans, _SENTENCE_SPANS_ARROW_TYPE),
        )


@dataclass(frozen=True)
class _Evidence:
    """Sentences containing a known feature, with their document indices, token ranges and matched features.

    Token ranges are inclusive and relative to the document. A sentence ends at a line break, or at a token that ends
    in a full stop, question mark or exclamation mark.
    """

    n_docs: int
    n_features: int
    docs: np.ndarray
    token_ranges: np.ndarray
    hit_sentences: np.ndarray
    hit_features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> "_Evidence":
        lines = pc.split_pattern(texts, "\n")
        tokens = Tokens.between_spaces(lines.flatten())
        is_sentence_end = pc.match_substring_regex(
            tokens.vocabulary, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_sentence_start = np.diff(tokens.owners, prepend=-1) > 0
        is_sentence_start[1:] |= is_sentence_end[tokens.ids[:-1]]
        sentence_starts = np.append(
            np.flatnonzero(is_sentence_start), len(is_sentence_start)
        )

        words = _normalize_words(tokens)
        word_ids, hashes = _extract_features(words.vocabulary)
        matched, feature_ids = chunks.lookup_hashes(features, hashes)
        matched_tokens = np.flatnonzero(
            np.isin(words.ids, word_ids[matched], kind="table")
        )
        sentence_ids = np.searchsorted(sentence_starts, matched_tokens, "right") - 1
        sentence_words = pa.table(
            {"sentence": sentence_ids, "word": words.ids[matched_tokens].astype(int)}
        )
        sentence_words = sentence_words.group_by(
            ["sentence", "word"], use_threads=False
        ).aggregate([])
        hits = sentence_words.join(
            pa.table({"word": word_ids[matched], "feature": feature_ids}),
            "word",
            use_threads=False,
        )

        sentences, hit_sentences = np.unique(
            hits["sentence"].to_numpy(), return_inverse=True
        )
        token_docs = pc.list_parent_indices(lines).to_numpy()[tokens.owners]
        doc_indices = token_docs[sentence_starts[sentences]]
        doc_starts = np.searchsorted(token_docs, doc_indices)
        token_ranges = np.column_stack(
            [
                sentence_starts[sentences] - doc_starts,
                sentence_starts[sentences + 1] - 1 - doc_starts,
            ]
        )
        return cls(
            len(texts),
            len(features),
            doc_indices,
            token_ranges,
            hit_sentences,
            hits["feature"].to_numpy(),
        )

    @classmethod
    def stacked(cls, parts: list["_Evidence"]) -> "_Evidence":
        doc_offsets = np.cumsum([0, *[part.n_docs for part in parts]])
        sentence_offsets = np.cumsum([0, *[len(part.docs) for part in parts]])
        return cls(
            doc_offsets[-1],
            parts[0].n_features,
            np.concatenate(
                [part.docs + offset for part, offset in zip(parts, doc_offsets)]
            ),
            np.concatenate([part.token_ranges for part in parts]),
            np.concatenate(
                [
                    part.hit_sentences + offset
                    for part, offset in zip(parts, sentence_offsets)
                ]
            ),
            np.concatenate([part.hit_features for part in parts]),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return _NON_TOXIC_LOGIT + np.bincount(
            self.hit_sentences, weights[self.hit_features], len(self.docs)
        )

    def hazards(self, logits: np.ndarray) -> np.ndarray:
        """Return, for each document, the negative log probability that none of its sentences is toxic."""
        return np.bincount(
            self.docs, np.logaddexp(0, logits) - _NON_TOXIC_HAZARD, self.n_docs
        )

    def by_feature(self, sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.hit_features, sentence_values[self.hit_sentences], self.n_features
        )


def _score_chunk(setup: tuple[ToxicityModel, float], texts: pa.Array) -> pa.Array:
    model, threshold = setup
    return model.assess(texts, threshold)


def _get_chunk_slices(texts: pa.Array) -> list[slice]:
    return list(chunks.chunk_slices(texts)) or [slice(0)]


def _normalize_words(tokens: Tokens) -> Tokens:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    return Tokens(
        normalized.dictionary,
        normalized.indices.to_numpy()[tokens.ids],
        tokens.owners,
        tokens.n_texts,
    )


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole-word and character n-gram feature."""
    word_ids, hashes = chunks.character_ngrams(words, *_NGRAM_LENGTHS)
    return np.append(np.arange(len(words)), word_ids), np.append(
        chunks.string_hashes(words), hashes
    )


def _count_feature_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of each distinct word, paired with that word's document frequency."""
    words = _normalize_words(Tokens.between_spaces(texts))
    vocab_size = max(1, len(words.vocabulary))
    doc_freqs = np.bincount(
        pc.unique(words.owners * vocab_size + words.ids).to_numpy() % vocab_size,
        minlength=vocab_size,
    )
    word_ids, hashes = _extract_features(words.vocabulary)
    return hashes, doc_freqs[word_ids]


def _select_toxic_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in toxic texts and their log-likelihood ratios (LLR)."""
    texts_by_class = [
        texts.filter(pa.array(mask)) for mask in (labels >= 0.5, labels < 0.5)
    ]
    features = np.zeros(0, np.uint64)
    for chunk_slice in _get_chunk_slices(texts_by_class[0]):
        features = np.sort(
            pc.unique(
                np.concatenate(
                    [
                        features,
                        _count_feature_occurrences(texts_by_class[0][chunk_slice])[0],
                    ]
                )
            ).to_numpy()
        )
    counts = np.zeros((2, len(features)))
    totals = np.zeros((2, 1))
    for class_idx, class_texts in enumerate(texts_by_class):
        for chunk_slice in _get_chunk_slices(class_texts):
            hashes, doc_freqs = _count_feature_occurrences(class_texts[chunk_slice])
            matched, feature_ids = chunks.lookup_hashes(features, hashes)
            counts[class_idx] += np.bincount(
                feature_ids, doc_freqs[matched], len(features)
            )
            totals[class_idx] += doc_freqs.sum()
    if not totals.all():
        return features[:0], np.zeros(0)
    totals[0] *= _MIN_EXCESS
    expected = counts.sum(axis=0) * totals / totals.sum()
    is_overrepresented = counts[0] > np.maximum(1, expected[0])
    llr_scores = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    ) * is_overrepresented
    top_indices = np.argsort(-llr_scores, kind="stable")[
        : min(max_features, np.count_nonzero(llr_scores > 0.01))
    ]
    return features[top_indices], llr_scores[top_indices]
