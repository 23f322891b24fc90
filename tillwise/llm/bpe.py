"""Byte-pair encoding (BPE) and decoding, using a pair occurrence index.

Each partition is processed in chunks, and a chunk's uncached words are concatenated into one linked list of symbols.
An index maps each mergeable pair to its positions. Merges are applied in ascending rank order, each to all of its
positions in one pass, and only the index entries of adjacent pairs are updated.
"""

import heapq
import json
import struct
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.chunks import as_list, apply_chunked_udf
from tillwise.llm.frames import text_or_empty
from tillwise.llm.word_splitting import WordSplitter, special_token_to_word, token_bytes

# Each worker clears its cache of encoded words once the estimated size exceeds this limit.
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130
_TOMBSTONE = -1
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
_TOKEN_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def apply_merges(words: Sequence[Sequence[int]], merges: Mapping[tuple[int, int], tuple[int, int]]) -> list[list[int]]:
    """Apply BPE merges to a batch of words. ``merges`` maps a pair of token ids to (rank, merged id)."""
    symbols = [_TOMBSTONE]
    for word in words:
        symbols += *word, _TOMBSTONE
    next_index, prev_index = array("i", range(1, len(symbols) + 1)), array("i", range(-1, len(symbols) - 1))
    pair_positions, merge_heap = defaultdict(list), []

    def index_pair(position: int) -> None:
        pair = symbols[position], symbols[next_index[position]]
        if pair in merges:
            if pair not in pair_positions:
                heapq.heappush(merge_heap, (merges[pair], pair))
            pair_positions[pair].append(position)

    for position in range(len(symbols) - 1):
        index_pair(position)
    while merge_heap:
        (_, merged_id), pair = heapq.heappop(merge_heap)
        for position in sorted(pair_positions.pop(pair)):
            right = next_index[position]
            if (symbols[position], symbols[right]) == pair:
                symbols[position], symbols[right] = merged_id, _TOMBSTONE
                next_index[position] = next_index[right]
                prev_index[next_index[right]] = position
                index_pair(prev_index[position])
                index_pair(position)
    bounds = pairwise(accumulate((len(word) + 1 for word in words), initial=0))
    return [[symbol for symbol in symbols[start:end] if symbol != _TOMBSTONE] for start, end in bounds]


class BpeCodec:
    """Byte-level BPE tokenizer loaded from a local ``tokenizer.json``, with optional end-of-word suffixes.

    Token ids and decoded text match the ``tokenizers`` package with truncation and padding disabled and no special
    tokens added or skipped. A special token that appears literally in the text is encoded as its id.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model, vocab = config["model"], config["model"]["vocab"]
        alphabet, word_suffix = [token for token in vocab if len(token) == 1], model.get("end_of_word_suffix") or ""
        self._byte_ids = {token_bytes(char)[0]: vocab[char] for char in alphabet}
        self._last_byte_ids = {token_bytes(char)[0]: vocab[char + word_suffix] for char in alphabet}
        self._merges = _build_merge_ranks(model["merges"], vocab)
        self._special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._splitter = WordSplitter(config)
        self._joins_bytes = config["decoder"] is not None
        self._spellings = _spellings(vocab, self._special_ids, self._joins_bytes)
        self._forget()

    def encode(self, docs: DataFrame, text_col: str = "text", packed: bool = False) -> DataFrame:
        """Tokenize each full text into ``token_ids``: an array or, if ``packed``, little-endian int32 bytes.

        Null and empty texts produce no ids. Overlapping occurrences of a pair merge left to right. Duplicate rows are
        preserved and empty input gives empty output. Other columns pass through, including nulls; an existing
        ``token_ids`` column is replaced.
        """
        chunk_fn, return_type = (BpeCodec.pack_chunk, "binary") if packed else (BpeCodec.encode_chunk, "array<int>")
        return docs.withColumn("token_ids", apply_chunked_udf(chunk_fn, self, text_or_empty(text_col), return_type))

    def decode(self, docs: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode array or packed token ids into ``decoded``, replacing any existing column of that name.

        Null lists decode to an empty string; null and unknown ids are skipped. If the tokenizer has no decoder, the
        raw token strings are joined with single spaces.
        """
        vocabulary = self._spellings, self._joins_bytes
        return docs.withColumn("decoded", apply_chunked_udf(_decode_chunk, vocabulary, F.col(ids_col), "string"))

    def encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts as lists of token ids."""
        return _unpack_token_ids(self.pack_chunk(texts))

    def pack_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts as packed token ids."""
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        pieces = self._splitter.pieces(texts)
        words = self._splitter.words(pieces.vocabulary)
        packed = self._packed_ids(as_list(words.vocabulary.cast(pa.binary())))
        for tokens in (words, pieces):
            packed = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, packed.take(tokens.ids)), b"")
        return packed

    def _forget(self) -> None:
        self._known = {special_token_to_word(token).encode(): _packed([token_id]) for token, token_id in self._special_ids.items()}
        self._known[b""], self._cached_bytes = b"", 0

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        cached_ids = list(map(self._known.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        symbols = [[*map(self._byte_ids.__getitem__, word[:-1]), self._last_byte_ids[word[-1]]] for word in cache_misses]
        self._known.update(zip(cache_misses, map(_packed, apply_merges(symbols, self._merges))))
        self._cached_bytes += sum(_ENTRY_BYTES + 3 * len(word) for word in cache_misses)
        return pa.array([ids or self._known[word] for word, ids in zip(words, cached_ids)], pa.binary())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    values = as_list(packed.fill_null(b""))
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]) // 4, np.frombuffer(b"".join(values), "<i4"))


def _decode_chunk(vocabulary: tuple[pa.Array, bool], encoded: pa.Array) -> pa.Array:
    decode_table, is_byte_level = vocabulary
    id_lists = encoded.fill_null([]) if pa.types.is_list(encoded.type) else _unpack_token_ids(encoded)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table))))
    offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
    if tokens.null_count:
        offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), b"" if is_byte_level else b" ")
    return pa.array([text.decode(errors="replace") for text in as_list(joined)] if is_byte_level else joined, pa.string())


def _validate_tokenizer_config(config: dict) -> None:
    model, pre_tokenizer = config["model"], config["pre_tokenizer"] or {}
    *first_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    has_word_suffix = bool(model.get("end_of_word_suffix"))
    checks = {
        "a plain BPE model": model["type"] == "BPE" and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
        "byte-level words without an added space": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"],
        "the standard splitting, unless words have end marks": has_word_suffix
        or (not first_steps and not config["normalizer"] and last_step.get("use_regex", True)),
        "the byte-level decoder or none": (config["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel",
        "special tokens that match as written": not any(
            token[flag] for token in config["added_tokens"] for flag in _TOKEN_MATCHING_OPTIONS
        ),
    }
    if missing := [requirement for requirement, passed in checks.items() if not passed]:
        raise ValueError(f"The vocabulary must have {', '.join(missing)}")


def _build_merge_ranks(merge_rules: list, ids: dict[str, int]) -> dict[tuple[int, int], tuple[int, int]]:
    merges, used_tokens = {}, set()
    for rank, rule in enumerate(merge_rules):
        left, right = rule.split(" ") if isinstance(rule, str) else rule
        if left + right in used_tokens:
            raise ValueError(f"The token {left + right!r} is merged with another before it is made")
        used_tokens.update((left, right))
        merges[ids[left], ids[right]] = rank, ids[left + right]
    return merges


def _spellings(ids: dict[str, int], special_ids: dict[str, int], as_bytes: bool) -> pa.Array:
    """Build the lookup table from token id to decoded bytes."""
    bytes_by_id = {token_id: token_bytes(token) if as_bytes else token.encode() for token, token_id in ids.items()}
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array([bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)], pa.binary())
