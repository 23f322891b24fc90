"""Pseudonyms keep their format, stay linked, and can be undone. All personal data here is made up for the tests."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_text,
    create_df_with_conflicting_columns,
)
from tillwise.llm.feistel import Permutation
from tillwise.llm.pseudonyms import pseudonymize, restore, rewrite_text

FORWARD = Permutation(b"test key")
BACKWARD = Permutation(b"test key", -1)
PII_VALUES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("account", "4111111111111112"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "+49 30 901820"),
    ("phone", "212-555-0147"),
    ("ip", "192.0.2.17"),
    ("date", "2024-02-29"),
    ("date", "3.11.1987"),
    ("date", "12/31/1999"),
    ("email", "Ann.Lee34@mail7.example.com"),
]


def pseudonymize_value(value: str, permutation: Permutation = FORWARD) -> str:
    return rewrite_text(permutation, value)[0]


def shape(value: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in number[::-1] if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


@pytest.mark.parametrize("bound", [2, 3, 10, 256, 1000])
def test_permutation_is_bijective_with_no_fixed_points(bound):
    permuted = [FORWARD.number(value, bound, "t") for value in range(bound)]
    assert sorted(permuted) == list(range(bound))
    assert all(output != value for value, output in enumerate(permuted))
    assert [BACKWARD.number(output, bound, "t") for output in permuted] == list(
        range(bound)
    )


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_replaces_pii_in_place_and_preserves_format(kind, value):
    text = f"🎁 see {value}, twice: {value}!!"
    rewritten, spans = rewrite_text(FORWARD, text)
    assert spans[0] == (kind, 6, 6 + len(value))
    assert rewritten == text.replace(value, pseudonymize_value(value))
    assert shape(pseudonymize_value(value)) == shape(value)
    assert (
        len(
            {
                value,
                pseudonymize_value(value),
                pseudonymize_value(value, Permutation(b"other key")),
            }
        )
        == 3
    )
    assert rewrite_text(BACKWARD, rewritten) == (text, spans)


@settings(deadline=None)
@given(
    st.integers(10**12, 10**19 - 1),
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.ip_addresses(v=4),
)
def test_pseudonyms_preserve_validity_and_are_reversible(number, day, address):
    assert passes_luhn(pseudonymize_value(str(number))) == passes_luhn(str(number))
    assert (
        date.fromisoformat(pseudonymize_value(str(day)))
        == datetime.strptime(pseudonymize_value(f"{day:%d.%m.%Y}"), "%d.%m.%Y").date()
    )
    assert ipaddress.ip_address(pseudonymize_value(str(address))) != address
    text = f"{number} on {day.month}/{day.day}/{day.year} from {address}"
    assert pseudonymize_value(pseudonymize_value(text), BACKWARD) == text


def test_iban_keeps_valid_checksum_and_trailing_text():
    replaced = pseudonymize_value("BE68 5390 0754 7034 EUR")
    compact = replaced.removesuffix(" EUR").replace(" ", "")
    assert len(compact) == 16
    assert (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_value("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_value("4111111111111111")
    assert pseudonymize_value("ANN@EXAMPLE.ORG").lower() == pseudonymize_value(
        "ann@example.org"
    )
    assert re.sub(
        r"\D", "", pseudonymize_value("+1 (212) 555-0147")
    ) == "1" + pseudonymize_value("212-555-0147").replace("-", "")


@pytest.mark.parametrize(
    "text",
    [
        "version 2.0 of 1999",
        "2023-02-30",
        "300.1.2.3",
        "1.2.3.4.5",
        "666-12-3456",
        "3.14159265358979",
        "a@b",
    ],
)
def test_values_that_fail_validation_are_unchanged(text):
    assert rewrite_text(FORWARD, text) == (text, [])


def test_spark_round_trip_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000) + " 078-05-1120"
    rows = [
        (0, None),
        (1, ""),
        (2, "plain"),
        *[(None, "mail a@b.org")] * 2,
        (3, long_text),
        (4, "7" * 10**5),
    ]
    docs = create_df_with_conflicting_columns(spark, rows)
    pseudonymized_df = pseudonymize(docs, "key")
    result = pseudonymized_df.collect()
    assert pseudonymized_df.columns == [*docs.columns, "pseudonyms"]
    assert [len(row.pseudonyms) for row in result] == [0, 0, 0, 1, 1, 1, 0]
    assert [row.text == text for row, (_, text) in zip(result, rows)] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert result[3] == result[4]
    assert restore(pseudonymized_df, "key").drop("pseudonyms").collect() == [
        (*row, *CONFLICTING_COLUMNS) for row in rows
    ]
    assert pseudonymize(create_documents_df(spark, []), "key").collect() == []
    with pytest.raises(ValueError, match="must not be empty"):
        pseudonymize(docs, "")
