"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII and keys are synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    enumerate_texts,
    edge_case_rows,
    generate_text,
    read_column_by_doc_id,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.feistel import FeistelCipher
from tickloom.llm.pii import pseudonymize, depseudonymize, rewrite_pii

KEY = b"a key for the tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (415) 555-0100": "phone",
    "+1 (015) 555-0100": "phone",
    "415.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "Jane.Doe+7@mail.example.com": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "1700000000004",
    "3163220311217393",
    "x4111111111111111",
    "3.4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "123-456-7890",
    "192.0.2.256",
    "192.0.02.17",
    "1.2.3.4.5",
    "1985-02-29",
    "Version 2.0 of 2024 costs $1,299.50 @home",
]


def pseudonym(value: str, key: bytes = KEY) -> str:
    return rewrite_pii(value, FeistelCipher(key))[0]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("bound", [1, 2, 10, 257, 1000])
def test_cipher_is_permutation_without_fixed_points(bound):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, bound, "test") for value in range(bound)
    ]
    assert sorted(ciphertexts) == list(range(bound))
    assert bound == 1 or all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, backward=True).permute(ciphertext, bound, "test")
        for ciphertext in ciphertexts
    ] == list(range(bound))


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_rewrite_pii_preserves_format_and_round_trips(value, kind):
    original = f"円 see {value}, or ask.\n{value}."
    text, spans = rewrite_pii(original, FeistelCipher(KEY))
    assert value not in text and shape(text) == shape(original)
    assert [
        (detected_kind, text[start:stop]) for detected_kind, start, stop in spans
    ] == [(kind, pseudonym(value))] * 2
    assert rewrite_pii(text, FeistelCipher(KEY, backward=True))[0] == original
    assert pseudonym(value) != pseudonym(value, b"another key")


@pytest.mark.parametrize("text", NON_PII_SAMPLES)
def test_values_failing_validation_are_unchanged(text):
    assert rewrite_pii(text, FeistelCipher(KEY)) == (text, [])


@pytest.mark.parametrize("key", [bytes([i]) for i in range(20)])
def test_pseudonyms_pass_independent_validation(key):
    card_digits = [int(digit) for digit in reversed(pseudonym("4111111111111111", key))]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonym("GB82WEST12345698765432", key)
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonym("192.0.2.17", key))


def test_pseudonyms_are_consistent_across_formats():
    phones = ["+1 (415) 555-0100", "+14155550100", "415-555-0100"]
    assert len({re.sub(r"\D", "", pseudonym(phone))[-10:] for phone in phones}) == 1
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d %B %Y",
        "%b %d, %Y",
        "%Y-%m-%dT00:00",
    ]
    dates = {
        datetime.strptime(pseudonym(datetime(1984, 2, 29).strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert len(dates) == 1 and datetime(1984, 2, 29) not in dates


def test_detects_valid_card_inside_invalid_number():
    assert (
        pseudonym("2024 4111 1111 1111 1111 123")
        == f"2024 {pseudonym('4111 1111 1111 1111')} 123"
    )


def test_dataframe_with_edge_cases_round_trips(spark):
    rows = edge_case_rows() + enumerate_texts(
        [*PII_SAMPLES, *NON_PII_SAMPLES, f"{generate_text(50_000, 1)} 192.0.2.17"]
    )
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    pseudonymized_df = pseudonymize(docs, KEY)
    assert pseudonymized_df.columns == docs.columns
    assert collect_sorted_tuples(pseudonymized_df, "doc_id", "text") == sort_rows(
        (doc_id, text and pseudonym(text)) for doc_id, text in rows
    )
    assert pseudonymized_df.filter("size(pii) > 0").count() == len(PII_SAMPLES) + 1
    assert collect_sorted_tuples(
        depseudonymize(pseudonymized_df, KEY), "doc_id", "text"
    ) == sort_rows(rows)


def test_pii_types_are_configurable(spark, no_docs):
    assert (
        pseudonymize(create_docs_df(spark, enumerate_texts(PII_SAMPLES)), KEY, ["ip"])
        .filter("size(pii) > 0")
        .count()
        == 1
    )
    assert pseudonymize(no_docs, KEY).collect() == []
    with pytest.raises(ValueError, match="passport"):
        pseudonymize(no_docs, KEY, ["passport"])


def test_query_replaces_all_pii_and_preserves_other_text(spark, sample_dir, configured):
    pii_pattern = re.compile(
        r"\+1 \(\d{3}\) \d{3}-\d{4}|\b4\d{15}\b|\b\d+\.\d+\.\d+\.\d+\b|[\w.]+@[\w.]+"
    )
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    with configured(queries.PSEUDONYM_SECRET_SETTING, KEY.decode()):
        rows = queries.pseudonymized_texts(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_pii for row in rows)
    for row in rows:
        pii_values = pii_pattern.findall(texts[row.doc_id])
        assert row.n_pii == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])


def test_warns_when_secret_is_missing(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonym_key(spark)
