"""Document quality classifier based on random-indexing word vectors (Kanerva, Kristofersson and Holst 2000).

Each word has a sparse random index vector derived from the hashes of its spelling and word shape. Its context vector
is the sum of its neighbours' index vectors across the corpus, rotated to distinguish left from right. The word vector
is the normalised sum of the two. Each document is pooled into three features: the mean word vector, its L2 norm, and
the mean cosine similarity of adjacent words. These feed a neural network with one hidden layer, whose output is
calibrated by temperature scaling on held-out labelled rows (Guo et al. 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillwise.llm import chunks
from tillwise.llm.chunks import Tokens
from tillwise.llm.frames import text_or_empty
from tillwise.llm.shipping import ship_library
from tillwise.llm.training import (
    SampleLimit,
    minimize_with_adam,
    collect_labelled_sample,
    sigmoid,
)
from tillwise.operators.sampling import SEED

# Word shape rules: each run of a character class collapses to one symbol. Punctuation is unchanged.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
_SPELLING_MARKS, _SHAPE_MARKS = 2, 2
_POOLED_TOKENS = 4096
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors. Words are hashed into a fixed number of slots to bound the table size."""

    contexts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        slots: int = 1 << 15,
        dimensions: int = 64,
    ) -> "WordVectors":
        """Fit context vectors on the full texts, without labels. Each task shuffles at most one row per slot."""
        ship_library(docs.sparkSession)
        texts_df = docs.select(text_or_empty(text_col).alias("text"))
        partial_sums_df = texts_df.mapInArrow(
            partial(_sum_context_vectors, slots, dimensions),
            "slot long, sums array<long>",
        )
        elementwise_sum = array(
            *[F.sum(col("sums")[dim]) for dim in range(dimensions)]
        ).alias("sums")
        sums = partial_sums_df.groupBy("slot").agg(elementwise_sum).toArrow()
        contexts = np.zeros((slots, dimensions))
        contexts[sums["slot"].to_numpy()] = (
            pc.list_flatten(sums["sums"]).to_numpy().reshape(-1, dimensions)
        )
        # Project out the component common to all contexts, since it does not discriminate between words.
        mean_direction = _normalize_rows(contexts.sum(axis=0, keepdims=True))
        return cls(
            _normalize_rows(
                contexts - contexts @ mean_direction.T * mean_direction
            ).astype(np.float32)
        )

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the vector for each word. Out-of-vocabulary words still have an index vector."""
        slots, dim_indices, signs = _build_index_vectors(words, *self.contexts.shape)
        vectors = self.contexts[slots]
        for dim, sign in zip(dim_indices, signs):
            vectors[np.arange(len(words)), dim] += sign
        return _normalize_rows(vectors)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into one feature row for the network. Texts without words get all zeros."""
        tokens = Tokens.between_spaces(texts)
        embeddings = self.of_words(tokens.vocabulary)
        vector_sums = np.zeros((len(texts), embeddings.shape[1]))
        similarity_sums = np.zeros(len(texts))
        offsets = tokens.offsets.tolist()
        for doc_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
            for batch_start in range(start, end, _POOLED_TOKENS):
                vectors = embeddings[
                    tokens.ids[batch_start : min(end, batch_start + _POOLED_TOKENS + 1)]
                ]
                vector_sums[doc_idx] += vectors[:_POOLED_TOKENS].sum(axis=0)
                similarity_sums[doc_idx] += np.einsum(
                    "ij,ij", vectors[:-1], vectors[1:]
                )
        token_counts = np.diff(offsets)
        means = vector_sums / np.maximum(token_counts, 1)[:, None]
        return np.column_stack(
            [
                means,
                np.linalg.norm(means, axis=1),
                similarity_sums / np.maximum(token_counts - 1, 1),
            ]
        )


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one hidden ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 300,
    ) -> "Network":
        """Train on the first 80% of the pooled rows and calibrate on the rest. Rows must be in random order."""
        n_features = inputs.shape[1]
        if len(set(labels)) < 2:
            prior_logit = np.log(
                [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]
            )
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                [np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), prior_logit],
            )
        n_train = len(labels) - int(len(labels) * _CALIBRATION_FRACTION)
        # Scale the three pooled features to equal total variance so the high-dimensional mean does not dominate.
        variances = inputs.var(axis=0)
        variances[:-2] = variances[:-2].sum()
        centre = inputs.mean(axis=0)
        scale = np.sqrt(variances / n_features) + 1e-4
        x_train = (inputs[:n_train] - centre) / scale
        y_train = labels[:n_train]

        def compute_gradients(w1, b1, w2, b2):
            activations = np.maximum(x_train @ w1 + b1, 0)
            errors = sigmoid(activations @ w2 + b2) - y_train
            hidden_grad = np.outer(errors, w2) * (activations > 0)
            return [
                x_train.T @ hidden_grad + w1,
                hidden_grad.sum(axis=0),
                activations.T @ errors + w2,
                errors.sum(keepdims=True),
            ]

        sample_normal = np.random.default_rng(SEED).normal
        initial_params = [
            sample_normal(0, n_features**-0.5, (n_features, hidden_size)),
            np.zeros(hidden_size),
            sample_normal(0, 0.1, hidden_size),
            np.zeros(1),
        ]
        layers = minimize_with_adam(initial_params, compute_gradients, steps, rate=0.02)
        logits = cls(centre, scale, layers).logits(inputs[n_train:])
        return cls(centre, scale, layers, fit_temperature(logits, labels[n_train:]))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of the positive class."""
        w1, b1, w2, b2 = self.layers
        activations = np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0)
        return (activations @ w2 + b2) / self.temperature


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature with the lowest log loss. Platt's label smoothing limits small-sample overfitting."""
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that combines word vectors with a calibrated neural network."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_limit: SampleLimit = SampleLimit(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityModel":
        """Fit word vectors on all documents and the network on a labelled sample capped by ``sample_limit``.

        Null labels and ids are ignored, and duplicates count once. With no labels or only one class, every text is
        scored with the smoothed positive-class prior.
        """
        vectors = WordVectors.fit(docs, text_col)
        texts, targets = collect_labelled_sample(
            docs, labels, label_col, sample_limit, id_col, text_col
        )
        inputs = np.concatenate(
            [
                vectors.pooled(texts[chunk_slice])
                for chunk_slice in (slice(0), *chunks.chunk_slices(texts))
            ]
        )
        return cls(vectors, Network.fit(inputs, targets))

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add ``score`` (the full text's positive-class probability) and ``predicted`` (1 if ``score >= threshold``).

        Null texts are scored as empty strings. Duplicate rows are preserved and empty input yields empty output. Other
        columns pass through, including nulls; existing columns with an output name are overwritten.
        """
        scored_df = docs.withColumn("score", self._probability(text_col))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving the columns unchanged."""
        return docs.filter(self._probability(text_col) >= threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability for each text in a chunk."""
        return pa.array(
            sigmoid(self.network.logits(self.vectors.pooled(texts))).round(9)
        )

    def _probability(self, text_col: str) -> Column:
        return chunks.apply_chunked_udf(
            QualityModel.probabilities, self, text_or_empty(text_col), "double"
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[:, None]
    )


def _build_index_vectors(
    words: pa.Array, slots: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's slot and the dimensions and signs of its sparse index vector, with one row per entry."""
    shapes, shape_ids = words, np.arange(len(words))
    for pattern, symbol in _SHAPE_RULES:
        encoded = pc.replace_substring_regex(
            shapes, pattern, symbol
        ).dictionary_encode()
        shapes = encoded.dictionary
        shape_ids = encoded.indices.to_numpy()[shape_ids]
    word_hashes = chunks.string_hashes(words)
    shape_hashes = chunks.mix_hashes(chunks.string_hashes(shapes))[shape_ids]
    hash_bits = [word_hashes >> np.uint64(16 * i) for i in range(_SPELLING_MARKS)]
    hash_bits += [shape_hashes >> np.uint64(16 * i) for i in range(_SHAPE_MARKS)]
    hash_bits = (np.stack(hash_bits) & np.uint64(0xFFFF)).astype(np.int64)
    return (
        (word_hashes >> np.uint64(32)).astype(np.int64) % slots,
        (hash_bits >> 1) % dimensions,
        2 * (hash_bits & 1) - 1,
    )


def _sum_context_vectors(
    slots: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((slots, dimensions), np.int64)
    for chunk in chunks.iter_chunks(batches):
        tokens = Tokens.between_spaces(chunk["text"])
        word_slots, dim_indices, signs = _build_index_vectors(
            tokens.vocabulary, slots, dimensions
        )
        is_same_doc = tokens.owners[:-1] == tokens.owners[1:]
        left = tokens.ids[:-1][is_same_doc]
        right = tokens.ids[1:][is_same_doc]
        for words, neighbours, rotation in ((left, right, 1), (right, left, -1)):
            row_starts = word_slots[words] * dimensions
            for dim, sign in zip((dim_indices + rotation) % dimensions, signs):
                np.add.at(
                    sums.reshape(-1), row_starts + dim[neighbours], sign[neighbours]
                )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    sum_arrays = pa.ListArray.from_arrays(
        np.arange(len(nonzero_slots) + 1, dtype=np.int32) * dimensions,
        sums[nonzero_slots].ravel(),
    )
    yield pa.record_batch({"slot": nonzero_slots, "sums": sum_arrays})
