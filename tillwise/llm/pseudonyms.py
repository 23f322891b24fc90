"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated, then mapped to a valid value of the same format by a keyed permutation. The mapping is
deterministic across documents without a shared lookup table, collision-free, and reversible with the secret key.
Lengths, separators, letter case and character offsets are preserved.

| Kind | Validation | Preserved in the pseudonym |
| --- | --- | --- |
| email | regex match | the top-level domain; the character class (letter or digit) at each position |
| iban | mod 97 | the country code, a valid checksum |
| card, account | 13 to 19 digits; a card passes the Luhn check | the Luhn remainder, so mistyped cards are masked too |
| ip | four octets up to 255 | the number of digits per octet |
| date | a valid date from 1900 to 2099 | the order and widths of the fields |
| ssn | a valid area, group and serial number | the validity of all three parts |
| phone | 7 to 15 digits after a plus, or North American format | the country code, if delimited |
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillwise.llm.chunks import as_list, apply_chunked_udf
from tillwise.llm.feistel import Permutation

_PII_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "ip": r"(?<!\w)(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
    "date": r"(?<!\w)(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4})(?![^\WT])",
    "ssn": r"(?<!\w)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w)",
    "phone": r"(?<!\w)(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9](?:[ .()-]{0,2}[0-9]){6,14})(?!\w)",
    "card": r"(?<!\w)(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)",
}
_PII_REGEX = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items())
)
_NUMBER = re.compile("[0-9]+")
_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
# Ranges of one-, two- and three-digit IPv4 octets.
_OCTETS = (range(10), range(10, 100), range(100, 256))
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"

Replacement = tuple[str, str] | None


def pseudonymize(
    docs: DataFrame,
    key: str | bytes,
    text_col: str = "text",
    spans_col: str = "pseudonyms",
) -> DataFrame:
    """Pseudonymize PII in ``text_col`` and add the replaced (kind, start, end) spans as ``spans_col``.

    Texts are processed in full, and offsets are in code points. Null, empty and PII-free texts are unchanged and get
    an empty span list. If patterns overlap, the leftmost match wins. Rows are processed independently without a
    shuffle, so duplicates are preserved and empty input yields empty output. Other columns pass through, including
    nulls; an existing ``spans_col`` is overwritten.
    """
    return _rewrite_documents(docs, _create_permutation(key, 1), text_col, spans_col)


def restore(
    docs: DataFrame,
    key: str | bytes,
    text_col: str = "text",
    spans_col: str = "pseudonyms",
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_documents(docs, _create_permutation(key, -1), text_col, spans_col)


def rewrite_text(
    permutation: Permutation, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute the valid PII values in a text and return the rewritten text with the replaced spans."""
    parts, spans, last_end, search_pos = [], [], 0, 0
    while match := _PII_REGEX.search(text, search_pos):
        search_pos = match.start() + 1
        if replacement := _REPLACERS[match.lastgroup](permutation, match[0]):
            kind, pseudonym = replacement
            parts += text[last_end : match.start()], pseudonym
            last_end = search_pos = match.start() + len(pseudonym)
            spans.append((kind, match.start(), last_end))
    return "".join([*parts, text[last_end:]]), spans


def _create_permutation(key: str | bytes, direction: int) -> Permutation:
    if not key:
        raise ValueError("The key must not be empty")
    return Permutation(key.encode() if isinstance(key, str) else key, direction)


def _rewrite_documents(
    docs: DataFrame, permutation: Permutation, text_col: str, spans_col: str
) -> DataFrame:
    text = col(text_col).cast("string")
    # Every PII pattern requires a digit or "@", so other texts need not be serialized to Python workers.
    result = apply_chunked_udf(
        _rewrite_chunk,
        permutation,
        when(text.rlike("[0-9@]"), text),
        f"text string, spans {_SPANS_TYPE}",
    )
    return docs.withColumns(
        {text_col: coalesce(result["text"], text), spans_col: result["spans"]}
    )


def _rewrite_chunk(permutation: Permutation, texts: pa.Array) -> pa.Array:
    rows = [
        (None, []) if text is None else rewrite_text(permutation, text)
        for text in as_list(texts)
    ]
    return pa.array(
        rows, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)})
    )


def _replace_digits(value: str, new_digits: Iterable) -> str:
    replacements = iter(new_digits)
    return re.sub("[0-9]", lambda _: str(next(replacements)), value)


def _replace_numbers(value: str, numbers: Iterable[int]) -> str:
    replacements = iter(numbers)
    return _NUMBER.sub(
        lambda match: str(next(replacements)).zfill(len(match[0])), value
    )


def _permute_alphanumerics(permutation: Permutation, value: str, tweak: str) -> str:
    """Permute a value's ASCII letters and digits as one case-insensitive sequence, then restore the original case."""
    chars = [char.lower() for char in re.findall("[A-Za-z0-9]", value)]
    permuted = iter(
        permutation.symbols(
            chars,
            [digits if char in digits else ascii_lowercase for char in chars],
            tweak,
        )
    )
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(permuted).upper() if match[0] in ascii_uppercase else next(permuted)
        ),
        value,
    )


def _replace_email(permutation: Permutation, value: str) -> Replacement:
    prefix, _, tld = value.rpartition(".")
    return (
        "email",
        f"{_permute_alphanumerics(permutation, prefix, 'email.' + tld.lower())}.{tld}",
    )


def _replace_iban(permutation: Permutation, value: str) -> Replacement:
    def compute_checksum(account: str) -> str:
        numeric_form = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(numeric_form) * 100 % 97:02}"

    # A short word or number after the IBAN can match as an extra group, so drop trailing groups until it validates.
    while len(value.replace(" ", "")) >= 15:
        if compute_checksum(value[4:]) == value[2:4]:
            account = _permute_alphanumerics(
                permutation, value[4:], "iban." + value[:2]
            )
            return "iban", value[:2] + compute_checksum(account) + account
        value = value.rpartition(" ")[0]
    return None


def _luhn_remainder(card_digits: list[int]) -> int:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(card_digits))
        )
        % 10
    )


def _replace_card(permutation: Permutation, value: str) -> Replacement:
    card_digits = [int(char) for char in value if char in digits]
    remainder = _luhn_remainder(card_digits)
    payload = permutation.symbols(
        card_digits[:-1], [range(10)] * (len(card_digits) - 1), f"card.{remainder}"
    )
    check_digit = (remainder - _luhn_remainder([*payload, 0])) % 10
    return "account" if remainder else "card", _replace_digits(
        value, [*payload, check_digit]
    )


def _replace_ip(permutation: Permutation, value: str) -> Replacement:
    octets = [int(octet) for octet in value.split(".")]
    if max(octets) > 255:
        return None
    return "ip", _replace_numbers(
        value,
        permutation.symbols(octets, [_OCTETS[len(str(n)) - 1] for n in octets], "ip"),
    )


def _replace_ssn(permutation: Permutation, value: str) -> Replacement:
    parts = [int(part) for part in value.split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "ssn", _replace_numbers(value, permutation.symbols(parts, _SSN_PARTS, "ssn"))


def _replace_phone(permutation: Permutation, value: str) -> Replacement:
    country_code = re.match(r"(?:\+[0-9]{1,3}(?![0-9])|\+[0-9])?", value)[0]
    return "phone", country_code + _permute_alphanumerics(
        permutation, value[len(country_code) :], "phone"
    )


def _parse_date(value: str) -> tuple[str, date] | None:
    """Return the field order and parsed date, or None if invalid or out of range. Ambiguous dates are day-first."""
    fields = _NUMBER.findall(value)
    for field_order in ("ymd",) if len(fields[0]) == 4 else ("dmy", "mdy"):
        parts = dict(zip(field_order, map(int, fields)))
        try:
            parsed_date = date(parts["y"], parts["m"], parts["d"])
        except ValueError:
            continue
        return (
            (field_order, parsed_date) if _FIRST_DAY <= parsed_date < _END_DAY else None
        )
    return None


def _replace_date(permutation: Permutation, value: str) -> Replacement:
    if not (parsed := _parse_date(value)):
        return None
    field_order, parsed_date = parsed

    def format_date(day_offset: int) -> str:
        new_date = _FIRST_DAY + timedelta(day_offset)
        return _replace_numbers(
            value,
            [
                {"y": new_date.year, "m": new_date.month, "d": new_date.day}[field]
                for field in field_order
            ],
        )

    def has_same_format(day_offset: int) -> bool:
        return (
            len(format_date(day_offset)) == len(value)
            and _parse_date(format_date(day_offset))[0] == field_order
        )

    permuted_offset = permutation.number(
        (parsed_date - _FIRST_DAY).days,
        (_END_DAY - _FIRST_DAY).days,
        "date",
        has_same_format,
    )
    return "date", format_date(permuted_offset)


_REPLACERS = {
    "email": _replace_email,
    "iban": _replace_iban,
    "ip": _replace_ip,
    "date": _replace_date,
    "ssn": _replace_ssn,
    "phone": _replace_phone,
    "card": _replace_card,
}
