"""All credentials, names and addresses in these tests are fake."""

import random
import re

import pytest

from listenlab.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_python_operators,
    random_text,
)
from tests.support import assert_rows_equal, collect_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0Key/" * 3
HEX_DIGITS = "0123456789abcdef"


def brute_force_scan(text, max_distance):
    """Yield the expected findings by comparing all pairs of pattern matches in ``text``."""
    scope_breaks = [m.start() for m in re.finditer(r"\n(?=\s*?\n|\[\w+\])", text)]
    matches = sorted(
        (
            m.start(),
            rank,
            m.end(),
            kind,
            sum(offset < m.start() for offset in scope_breaks),
        )
        for rank, kind in enumerate(CREDENTIAL_PATTERNS)
        for m in re.finditer(kind.pattern, text, re.ASCII)
        if len(m[kind.value_group]) >= kind.min_length
    )
    strong_spans = [(start, end) for start, _, end, kind, _ in matches if kind.strong]
    matches = [
        m
        for m in matches
        if m[3].strong or not any(a < m[2] and m[0] < b for a, b in strong_spans)
    ]
    for start, _, end, kind, scope in matches:
        linked_roles = {
            other_kind.role
            for other_start, _, other_end, other_kind, other_scope in matches
            if scope == other_scope
            and other_start <= end + max_distance
            and other_end >= start - max_distance
            if (kind.role == SECRET) != (other_kind.role == SECRET)
        }
        if kind.strong or linked_roles:
            yield kind.name, start, end, sorted(linked_roles)


def scan_texts(spark, texts):
    scanned = collect_tuples(
        scan_secrets(make_documents_df(spark, enumerate(texts))), "text", "secrets"
    )
    return {
        text: [(m["kind"], text[m["start"] : m["end"]]) for m in matches]
        for text, matches in scanned
    }


@pytest.mark.parametrize("reach", [7, 40])
def test_interval_join_matches_brute_force(spark, reach):
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        HEX_DIGITS,
        "token=",
        "Secret : '",
        "pwd=abcd",
        "user=kim",
        "10.0.0.1",
        "🌙é",
    ]
    fragments += [
        "db://kim:pw@db.example",
        "host: db.example",
        "\n\n",
        "\n[next]",
        "filler " * 4,
    ]
    fragments += [" "] * 12
    rng = random.Random(reach)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    scanned = scan_secrets(make_documents_df(spark, enumerate(texts)), reach)
    for text, matches in collect_tuples(scanned, "text", "secrets"):
        actual = [
            (match["kind"], match["start"], match["end"], match["linked_to"])
            for match in matches
        ]
        assert actual == list(brute_force_scan(text, reach)), text
    assert not get_python_operators(scanned)


def test_strong_patterns_require_only_min_length(spark):
    expected = {
        f'🌙 API_KEY" = "{HEX_DIGITS}"': [
            ("assign", f'API_KEY" = "{HEX_DIGITS}'),
            ("hex", HEX_DIGITS),
        ],
        f"x{FAKE_ACCESS_KEY_ID[:18]}y": [("access", FAKE_ACCESS_KEY_ID[:18])],
        f"{FAKE_ACCESS_KEY_ID[:17]} {HEX_DIGITS[1:]} {HEX_DIGITS.upper()} token=elevenchars": [],
        "token=secret = swallowed_by_a_failed_match": [],
    }
    assert scan_texts(spark, expected) == expected


def test_weak_patterns_require_nearby_complementary_match_in_same_scope(spark):
    expected = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_SECRET_KEY} pwd=abcd": [],
        "user=kim at https://db.example": [],
        f"see https://docs.example/d/{FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        "user=kim\n[other]\npwd=abcd": [],
        "Server=db;Uid=kim;Pwd=abcd": [
            ("host", "Server=db"),
            ("user", "Uid=kim"),
            ("password", "Pwd=abcd"),
        ],
    }
    assert scan_texts(spark, expected) == expected


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark):
    long_text = random_text(0, 50_000)
    expected_by_input = {
        f'é🌙 token = "{HEX_DIGITS}" and {FAKE_ACCESS_KEY_ID}.': 'é🌙 token = "***" and ***.',
        f"{HEX_DIGITS} {long_text} {HEX_DIGITS}": f"*** {long_text} ***",
        "db://kim:hunter2@db.example/x": "db://kim:***@db.example/x",
        "user=kim pwd=abcd": "user=*** pwd=***",
        "f" * 100_000: "***",
    } | {text: text for text in [*EDGE_CASE_TEXTS, "user=kim"]}
    redacted = redact_secrets(make_documents_df(spark, enumerate(expected_by_input)))
    assert_rows_equal(
        redacted,
        collect_tuples(make_documents_df(spark, enumerate(expected_by_input.values()))),
    )
    assert not any(scan_texts(spark, expected_by_input.values()).values())


def test_redaction_matches_per_character_masking(spark):
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        HEX_DIGITS,
        "token=",
        "pwd=abcd",
        "user=kim",
        "🌙é" * 90,
        "\r\n",
        " ",
        " ",
        " ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        f"{'🌙' * length}{HEX_DIGITS}{suffix}"
        for length in (495, 496, 512)
        for suffix in ("", "z")
    ]
    docs = make_documents_df(spark, enumerate(texts))
    expected = []
    for doc_id, text, matches in collect_tuples(
        scan_secrets(docs), "doc_id", "text", "secrets"
    ):
        masked_offsets = {
            offset
            for match in matches
            for offset in range(match["value_start"], match["end"])
        }
        masked_text = "".join(
            "#" if offset in masked_offsets else char
            for offset, char in enumerate(text)
        )
        expected.append((doc_id, re.sub("#+", "<hidden>", masked_text)))
    redacted = redact_secrets(docs, mask="<hidden>")
    assert_rows_equal(redacted.select("doc_id", "text"), expected)
    assert not get_python_operators(redacted)


def test_redacts_document_with_many_secrets(spark):
    docs = make_documents_df(spark, [(1, f"é {HEX_DIGITS}\n" * 100_000)])
    assert collect_tuples(redact_secrets(docs), "text") == [("é ***\n" * 100_000,)]


def test_handles_null_duplicate_and_empty_inputs(spark):
    rows = [(doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, HEX_DIGITS, [0]),
        (0, f" {HEX_DIGITS}", [1]),
        *[(0, f"{HEX_DIGITS} {HEX_DIGITS}", [0, 17])] * 2,
    ]
    docs = make_documents_df(spark, [row[:2] for row in rows])
    scanned = scan_secrets(docs)
    assert sorted(scanned.columns) == sorted(docs.columns)
    assert_rows_equal(scanned.select("doc_id", "text", "secrets.start"), rows)
    assert_rows_equal(scan_secrets(make_documents_df(spark, [])), [])
