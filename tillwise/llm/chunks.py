"""Executor-side text utilities: size-bounded chunking, tokenization, and word and character n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwise.llm.shipping import ship_library

# Target amount of text a task processes at once. A single text longer than this is not split.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(values: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split an array of texts or 32-bit id lists into chunks of about ``target_bytes``."""
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    chunk_ids = (
        np.cumsum(lengths, dtype=np.int64) * (4 if is_list else 1) // target_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_chunks(batches: Iterable, column: str | None = "text") -> Iterator:
    """Yield a partition in chunks: record batches sized by ``column``, or plain arrays if ``column`` is None."""
    for batch in batches:
        yield from (
            batch[rows] for rows in chunk_slices(batch[column] if column else batch)
        )
    # Release unused Arrow memory so that an idle worker does not retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_chunked_udf(
    chunk_fn: Callable[[Any, pa.Array], pa.Array],
    model: Any,
    values: Column,
    return_type: str,
) -> Column:
    """Apply ``chunk_fn(model, chunk)`` as an Arrow UDF. The model is broadcast, so its size must be bounded."""
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            chunk_fn(broadcast_model.value, chunk)
            for chunk in iter_chunks(batches, None)
        )

    apply.__name__ = chunk_fn.__name__
    return arrow_udf(apply, return_type)(values)


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def as_list(strings: pa.Array) -> list[str]:
    """Convert a string array to a Python list. Equivalent to ``to_pylist`` but several times faster."""
    return strings.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts, in order. Per-token work runs once per vocabulary entry."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Tokens":
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        non_empty = ids != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            ids[non_empty],
            text_indices[non_empty],
            len(token_lists),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts by splitting on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def offsets(self) -> np.ndarray:
        """Token offsets per text: text i spans ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per vocabulary entry, over the tokens of each text."""
        return sum_by_group(self.owners, values, self.ids, self.n_texts)


def sum_by_group(
    group_ids: np.ndarray, table: np.ndarray, row_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``table[row_indices]`` by group, one column at a time to avoid materializing all selected rows."""
    sums = np.zeros((n_groups, table.shape[1]))
    for column_index, column in enumerate(table.T):
        sums[:, column_index] = np.bincount(group_ids, column[row_indices], n_groups)
    return sums


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` unsigned values."""
    n_windows = max(0, len(values) - window_size + 1)
    hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes = mix_hashes(hashes) + values[offset : offset + n_windows]
    return mix_hashes(mix_hashes(hashes))


def character_ngrams(words: pa.Array, *lengths: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram of the given lengths, padding words with a space on each side."""
    code_points = np.frombuffer(
        f" {'  '.join(as_list(words))} ".encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = np.ones(len(word_indices), np.uint64)
    ngrams = []
    for length in range(1, max(lengths) + 1):
        n_windows = max(0, len(word_indices) - length + 1)
        hashes = mix_hashes(
            hashes[:n_windows] + code_points[length - 1 : length - 1 + n_windows]
        )
        if length in lengths:
            within_word = word_indices[:n_windows] == word_indices[length - 1 :]
            ngrams.append((word_indices[:n_windows][within_word], hashes[within_word]))
    return tuple(map(np.concatenate, zip(*ngrams)))


def lookup_hashes(
    known_hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query hashes found in ``known_hashes``, and their indices in that array."""
    positions = (
        pc.index_in(query_hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()
    )
    return positions >= 0, positions[positions >= 0]
