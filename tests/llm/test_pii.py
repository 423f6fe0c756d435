"""Test PII span detection and redaction. All addresses, numbers and credentials are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.pii.spans import PiiScanner, redact_pii
from meterworks.sources.tables import create_small_dataframe
from tests.llm import brute_force

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@.+- ()_a0é٣İ😀",
    "255",
    "256",
    "1.2",
    ".3.4",
    "a@b.c",
    "+49",
    "4111",
    "1111 1111",
]


def scan_pii(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in SCANNER.spans(text)]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111-1111-1111-1111"]), max_size=30).map(
        "".join
    )
)
def test_anchor_scan_matches_regex_reference(text):
    basic_spans = [
        span for span in SCANNER.spans(text) if span[0] in brute_force.PII_PATTERNS
    ]
    assert basic_spans == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("1.2.3.4.5.6.7.999 or 0001.2.3.4", [("ip", "1.2.3.4"), ("ip", "0001.2.3.4")]),
        ("7 4111 1111 1111 1111", [("printed_card", "4111 1111 1111 1111")]),
        ("7 4111 1111 1111 1112, 1999 2000 2001 2002 2001", []),
        (
            "1.2.3.4 4111111111111111",
            [("ip", "1.2.3.4"), ("printed_card", "4111111111111111")],
        ),
        (
            "3782 822463 10005, 0.378282246310005",
            [("printed_card", "3782 822463 10005")],
        ),
        (
            "+1 555-010-0199 10.0.0.12",
            [("ip", "10.0.0.12"), ("run_on_phone", "+1 555-010-0199")],
        ),
        ("+12345678901234567890, +1 234", []),
        (
            "to jo [at] mail (DOT) example.",
            [("spelled_email", "jo [at] mail (DOT) example")],
        ),
        (
            f"use AKIA{'X' * 16} in SLOVAKIA{'X' * 16}",
            [("access_key", f"AKIA{'X' * 16}")],
        ),
        ("ftp://jo:hunter2@host/", [("login", "jo:hunter2")]),
        ('API_KEY = "abc123xyz",', [("secret", "abc123xyz")]),
        ("my_token: t0ps3cret.", [("secret", "t0ps3cret")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-345678", [("account", "12-345678")]),
        ("SSN 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
        ("Address: 12B Old Mill Road, Anytown", [("street", "12B Old Mill Road")]),
        ("IPv6 2001:db8::7. ipv6 12:30", [("ipv6", "2001:db8::7")]),
        ("Tel.: (030) 555 0100", [("local_phone", "(030) 555 0100")]),
        (
            "hotel 1234567, http://host:80/a, a secret: nothing, token count, account 12",
            [],
        ),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_parsers_expand_and_validate_spans(text, spans):
    assert scan_pii(text) == spans


@pytest.mark.parametrize(
    "unit",
    ["a", "@", "a@", "1", "1.", "1 ", "+1", "+1(", "token", "http://", "a[at]", "AKIA"],
)
def test_pathological_text_is_scanned_in_linear_time(unit):
    assert scan_pii(unit * 100_000 + " \n jo@mail.example")[0] == (
        "email",
        "jo@mail.example",
    )


def test_redaction_only_modifies_documents_with_pii(spark):
    rows = [
        (1, "😀 jo@10.0.0.1 or +1 555 010 0199.", 0),
        (2, " clean ", 99),
        (3, None, None),
    ]
    docs_df = create_small_dataframe(
        spark, "doc_id long, text string, n_chars int", rows
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted(redacted_df.collect()) == [
        (1, "😀 [EMAIL] or [PHONE].", 21),
        *rows[1:],
    ]
