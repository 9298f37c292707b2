"""Test PII detection and redaction. All addresses, numbers and accounts are fictitious."""

import random
import re
import time

import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import rows
from trafficlens.llm.personal_data import (
    Detector,
    find_personal_data,
    redact_personal_data,
)


def detect_spans(text):
    return Detector().spans(pa.array([text]))[0]


def plain_base_spans(text):
    """Return reference spans for the four base PII types, using unguarded regexes."""

    def extract_digits(candidate):
        return [int(digit) for digit in re.sub("[^0-9]", "", candidate)]

    def is_valid_card(candidate):
        luhn_digits = [
            d if n % 2 == 0 else 2 * d - 9 * (d > 4)
            for n, d in enumerate(extract_digits(candidate)[::-1])
        ]
        return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns():
    fragments = [
        "a",
        "a@b.c",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "٣",
        "1",
        "0",
        "255",
        "256",
        "1.2.3",
        "\n",
    ]
    fragments += ["4111111111111111", "+12025550143", "10.0.0.1"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in Detector().spans(pa.array(texts))
    ]
    assert actual == list(map(plain_base_spans, texts))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB82 WEST 1234 5698 7654 33", []),
        (
            "4111111111111111 5555555555554444",
            [
                ("embedded_card", "4111111111111111"),
                ("embedded_card", "5555555555554444"),
            ],
        ),
        ("card 4111111111111112", []),
        ("call 202-555-0143", [("local_phone", "202-555-0143")]),
        ("see 202-555-0143", []),
        ("id 123-45-6789", [("ssn", "123-45-6789")]),
        ("order 123-45-6789", []),
        ("ssn 666-45-6789", []),
        ("12345678Z but not 12345678A", [("dni", "12345678Z")]),
        ("born 1990-05-17", [("birth_date", "1990-05-17")]),
        ("built 1990-05-17 at 10:30:59 in std::abc", []),
        ("from 2001:db8::1", [("ipv6", "2001:db8::1")]),
        (
            "ann [at] example [dot] org",
            [("spelled_email", "ann [at] example [dot] org")],
        ),
    ],
)
def test_detects_additional_pii_types_using_checksums_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_spans(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_spans():
    assert [
        detect_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "the", "Server")
    ] == [0.25, 0.6, 0.95]


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a@", "a.", ":", "AB12"):
        assert (
            detect_spans(f"{fragment * 100_000}\n(at) ann@example.org")[-1].kind
            == "email"
        )
    assert time.process_time() - start_time < 30


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "😀 ann@example.org, +1 202 555 0143.",
        "10.0.0.1@example.org",
        "10.0.0.1@example.org",
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    actual = rows(find_personal_data(docs), "doc_id", "spans")
    assert [[span[:3] for span in spans] for _, spans in actual] == [
        plain_base_spans(text or "") for text in texts
    ]

    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == [
        None,
        "",
        "😀 [EMAIL], [PHONE].",
        *["[EMAIL]"] * 2,
    ]
    assert rows(redact_personal_data(create_documents_df(spark, []))) == []
