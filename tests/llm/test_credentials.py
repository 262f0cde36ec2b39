"""Tests for high-confidence spans (against a Python regex reference), weak span linking and redaction.

All credentials here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from farelake.llm import credentials, queries
from farelake.operators import joins
from tests import compare
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, make_documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp/0" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def find_high_confidence_spans(
    text: str | None, *, whole: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = (
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def test_detects_high_confidence_spans_at_code_point_offsets(spark, written_plans):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        " : ",
        "'",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:12],
        "AKIA",
        "🙂",
        "é",
        " ",
        "\n\n",
        "abc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        f"{FAKE_HEX_TOKEN} " * 3000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[10]),
        (11, texts[11]),
        (None, FAKE_ACCESS_KEY),
        (None, f" {FAKE_ACCESS_KEY}"),
    ]

    annotated_df = credentials.annotate(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop",
        "".join([*written_plans, compare.get_query_plan(annotated_df)]),
    )
    actual = annotated_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        high_confidence_spans = [
            (span.kind, span.start, span.end) for span in row.spans if not span.weak
        ]
        assert high_confidence_spans == find_high_confidence_spans(row.text)


def test_weak_candidates_require_nearby_complementary_span(spark):
    cases = {
        f"checksum {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY} and then {FAKE_SECRET}": [("opaque", FAKE_SECRET)],
        f"{FAKE_ACCESS_KEY}{' ' * 300}{FAKE_SECRET}": [("opaque", FAKE_SECRET)],
        f"{FAKE_ACCESS_KEY}{' ' * 301}{FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [],
        f"{FAKE_SECRET} {FAKE_SECRET} pwd=x1": [],
        "user=ada host=db.example.org": [],
        "host=db.example.org:5432\nuser=ada\npwd=x!1": [
            ("host", "db.example.org:5432"),
            ("account", "ada"),
            ("passphrase", "x!1"),
        ],
        "see db://ada:x1@example.org/a": [
            ("url_user", "ada"),
            ("url_password", "x1"),
            ("url_host", "example.org"),
        ],
        "login: ada, password: abcdefgh": [("account", "ada")],
    }
    for row in credentials.annotate(make_documents(spark, enumerate(cases))).collect():
        weak_spans = [
            (span.kind, row.text[span.start : span.end])
            for span in row.spans
            if span.weak
        ]
        assert weak_spans == cases[row.text]


def test_redaction_merges_overlaps_and_preserves_other_text_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f"{FAKE_ACCESS_KEY}{FAKE_HEX_TOKEN} é token='{FAKE_HEX_TOKEN}z' 🙂": "<redacted> é token='<redacted>' 🙂",
        "db://ada:x1@example.org": "db://<redacted>:<redacted>@example.org",
    }
    docs_df = with_conflicting_columns(make_documents(spark, enumerate(cases)))
    redacted_df = credentials.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_empty_input_returns_no_spans(spark):
    assert credentials.annotate(make_documents(spark, [])).collect() == []


def test_secret_spans_query_matches_reference(spark, test_data):
    documents = pq.read_table(test_data / "sf0.01" / "documents.parquet").to_pylist()
    expected = []
    for row in documents:
        spans = find_high_confidence_spans(row["text"], whole=True)
        counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (row["doc_id"], counts["assign"], counts["access"], counts["hex"], digest)
        )
    actual = queries.secret_spans(spark, str(test_data / "sf0.01")).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)


def test_redacts_all_secrets_in_long_list_and_preserves_separators(spark):
    # The keys are synthetic test data.
    separators = ["\ufeff 🙂 ", "\ufffe文\n", "\x00", " é "] * 5_000
    text = "".join(
        f"{index:032x}{separator}" for index, separator in enumerate(separators)
    )
    (row,) = credentials.redact(make_documents(spark, [(1, text)])).collect()
    assert row.text.split("<redacted>") == ["", *separators]


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # The truncated UTF-8 sequence and the password are synthetic test data.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(x'f0'), ' password=hunter22 end') AS text"
    )
    assert (
        credentials.redact(malformed_df).first().text
        == "\ufffd password=<redacted> end"
    )


def test_reports_full_assignment_but_redacts_only_its_value(spark, tmp_path):
    # The token and the password are synthetic test data.
    docs_df = make_documents(
        spark,
        [(1, f"🙂 token = '{FAKE_HEX_TOKEN}'"), (2, "user=ada password:abcdefgh")],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    first, second = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert (first.spans, second.spans) == (
        "assign:2:43,hex:11:43",
        "account:5:8,assign:9:26",
    )
    assert second.base_sha256 == hashlib.sha256(b"assign:9:26").hexdigest()
    assert min(credentials.redact(docs_df).collect()).text == "🙂 token = '<redacted>'"
