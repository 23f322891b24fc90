"""Normalise and pre-tokenize texts according to a ``tokenizer.json``, before BPE merges are applied.

Splitting is delegated to the ``tokenizers`` package so that its Unicode tables apply. All tables agree on Latin script,
so there the standard rules for vocabularies with an end-of-word suffix use a vectorised path that is ten times faster.
"""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwise.llm.chunks import Tokens, as_list

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_CHAR_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        256,
    )
)
# For tokenizers that encode whitespace, a piece ends before a space that is followed by a non-whitespace character.
_SPACED_PIECE = re.compile(r".[^ ]*+(?: (?!\S)[^ ]*+)*+", re.DOTALL)
# Visible characters below the combining marks, except the dotted capital I, which lowercases to two characters.
_LATIN_PIECE = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{24f}]*$"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    }
]


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def special_token_to_word(token: str) -> str:
    """Return a special token's placeholder word. It is unique: no ordinary word has a space after another character."""
    return f"special {token}"


class WordSplitter:
    """Splits texts into pieces at word boundaries, then splits the distinct pieces into words."""

    def __init__(self, config: dict):
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._drops_spaces = bool(config["model"].get("end_of_word_suffix"))
        overrides = {
            "added_tokens": [],
            "model": {**config["model"], "vocab": {}, "merges": []},
            "post_processor": None,
        }
        self._rules = Tokenizer.from_str(json.dumps(config | overrides))
        *pre_tokenizers, byte_level = config["pre_tokenizer"].get("pretokenizers", [{}])
        uses_regex = byte_level.get("use_regex", True)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        self._is_usual = (normalizers, pre_tokenizers) == (
            _LOWERCASE_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        ) and not uses_regex

    def pieces(self, texts: pa.Array) -> Tokens:
        """Split each text into pieces."""

        def split_keeping_spaces(text: str) -> list[str]:
            return [
                piece
                for part in self._special.split(text)
                for piece in _SPACED_PIECE.findall(part)
            ]

        if self._drops_spaces:
            return Tokens.between_spaces(texts)
        return Tokens.of_lists(
            pa.array(map(split_keeping_spaces, as_list(texts)), pa.list_(pa.string()))
        )

    def words(self, pieces: pa.Array) -> Tokens:
        """Split each piece into words."""
        pieces = pieces.cast(pa.string())
        use_fast_path = (
            pc.match_substring_regex(pieces, _LATIN_PIECE).to_numpy(
                zero_copy_only=False
            )
            & self._is_usual
        )
        for token in self._specials:
            use_fast_path &= ~pc.match_substring(pieces, token).to_numpy(
                zero_copy_only=False
            )
        space_delimited = pc.replace_substring_regex(
            pc.utf8_lower(pieces.filter(use_fast_path)), _WORD, r"\0 "
        )
        fallback_words = pa.array(
            map(self._by_the_rules, as_list(pieces.filter(~use_fast_path))),
            pa.list_(pa.string()),
        )
        all_words = pa.concat_arrays(
            [pc.ascii_split_whitespace(space_delimited), fallback_words]
        )
        return Tokens.of_lists(
            all_words.take((~use_fast_path).argsort(kind="stable").argsort())
        )

    def _by_the_rules(self, piece: str) -> list[str]:
        normalizer, words = self._rules.normalizer, []
        for index, part in enumerate(self._special.split(piece)):
            if index % 2:
                words.append(special_token_to_word(part))
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pre_tokens = self._rules.pre_tokenizer.pre_tokenize_str(normalized)
                words += [token_bytes(word).decode() for word, _ in pre_tokens]
        return words
