"""All personal data here is made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.llm.personal_data import BASE_KINDS, find_personal_data, personal_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 13 <= len(digits) <= 19 and (sum(map(int, odd)) + sum(int(c) for d in even for c in str(2 * int(d)))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


pieces = st.sampled_from(
    ["a@b.c", "@", ".", "-", " ", "+", "1", "25", "256.1.2.3", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "x", "é", "(", ")", "iban", "\n", "00", "a.b%c@d-e.f.g", "0"]
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
def test_base_kinds_equal_patterns(text):
    assert [span for span in personal_spans(text) if span[0] in BASE_KINDS] == expected(text)


@pytest.mark.parametrize(
    "before", ["Account Number: ", "Account No. ", "ACCOUNT NO ", "Passport No: ", "Konto Nr. ", "Tax ID: ", "tax ID ", "Customer ID ", "Member ID #", "Member Id ", "IBAN "]
)
@pytest.mark.parametrize("value", ["12345678", "X1234567", "NO9386011117947"])
def test_accounts_in_common_spellings(before, value):
    assert ("account", len(before), len(before + value)) in personal_spans(before + value)


def test_accounts_in_sentences_and_dates():
    found = lambda text: [text[start:end] for kind, start, end in personal_spans(text) if kind == "account"]
    assert found("my ssn is 123-45-6789, the account number is 12345678.") == ["123-45-6789", "12345678"]
    for text in ("account 2023-2024", "account 2024-06-15", "on account 15-06-2024 and", "account isolated 12345678"):
        assert found(text) == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "1." * 200_000, "a" * 300_000 + "@", "@" * 200_000, "+1" + " " * 300_000, "a@" * 100_000, "- 1" * 100_000):
        personal_spans(text)


def test_columns(spark):
    text = "Mail joe@example.org or see https://example.org/x. IBAN: DE89 3704 0044 0532 0130 00 thanks"
    rows = spark.createDataFrame([(text,), (None,), ("",), ("clean",)], "text string").select(
        find_personal_data("text").alias("spans"), redact("text").alias("text")
    ).collect()
    assert [(s.kind, text[s.start : s.end]) for s in rows[0].spans] == [
        ("email", "joe@example.org"), ("url", "https://example.org/x"), ("account", "DE89 3704 0044 0532 0130 00")
    ]
    assert rows[0].text == "Mail [EMAIL] or see [URL]. IBAN: [ACCOUNT] thanks"
    assert [(r.spans, r.text) for r in rows[1:]] == [([], None), ([], ""), ([], "clean")]
