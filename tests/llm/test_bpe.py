"""Tests for BPE encoding and decoding, using the ``tokenizers`` package as the reference."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import create_df
from tillwise.llm.bpe import BpeCodec, apply_merges

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\xa0",
    "'s",
    "'",
    "aaa",
    "ΑΣ",
    "İ",
    "e\u0301",
    "12",
    "🎁",
]
PIECES += ["<|endoftext|>", "<|", "!"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=6), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BpeCodec(path), Tokenizer.from_file(path)


def test_merges_apply_in_rank_order_then_left_to_right():
    merges = {(1, 2): (0, 5), (1, 1): (1, 6), (6, 6): (2, 7), (6, 5): (3, 8)}
    assert apply_merges(
        [[1, 1, 1, 1, 1], [1, 1, 2], [], [1, 1, 1, 2], [2]], merges
    ) == [[7, 1], [1, 5], [], [8], [2]]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode_chunk(pa.array(texts, pa.string())).to_pylist() == expected


def test_latin_character_splitting_and_casing_match_reference(both):
    codec, reference = both
    texts = [
        f"a{chr(codepoint)}b 1{chr(codepoint) * 2}! '{chr(codepoint)}"
        for codepoint in range(0x300)
    ]
    expected = [
        encoded.ids
        for encoded in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode_chunk(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    codec = both[0]
    texts = pa.array([generate_text(1, 200) + "<|endoftext|>"])
    cached_ids = codec.encode_chunk(texts)
    monkeypatch.setattr("tillwise.llm.bpe._CACHE_BYTES", 0)
    assert codec.encode_chunk(texts) == cached_ids


def test_spark_encode_and_decode_handle_edge_case_rows(spark, both):
    codec, reference = both
    texts = [
        None,
        "",
        " ",
        "It's twice",
        "It's twice",
        "".join(PIECES),
        generate_text(1, 30_000),
        "ab" * 20_000,
    ]
    docs = create_df_with_conflicting_columns(
        spark, [(None, text) for text in texts]
    ).withColumnRenamed("key", "token_ids")
    result = (
        codec.decode(codec.encode(docs))
        .select("token_ids", "decoded", "score")
        .collect()
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert result == [
        (ids, reference.decode(ids, skip_special_tokens=False), "score")
        for ids in expected_ids
    ]
    packed = (
        codec.decode(codec.encode(docs, packed=True))
        .select("token_ids", "decoded", "score")
        .collect()
    )
    assert [
        (np.frombuffer(id_bytes, "<u4").tolist(), *rest) for id_bytes, *rest in packed
    ] == result
    assert codec.encode(create_documents_df(spark, [])).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, both):
    codec, reference = both
    tokens_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([500, None, -1, 10**6, 127],), ([600],)],
    )
    expected = ["", reference.decode([500, 127]), reference.decode([600])]
    assert [row.decoded for row in codec.decode(tokens_df).collect()] == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level words"):
        BpeCodec(str(tmp_path / "other.json"))
