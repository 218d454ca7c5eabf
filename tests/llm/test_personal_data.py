"""Tests for PII detection and sensitive term redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    generate_text,
    read_corpus,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.personal_data import (
    PII_PATTERNS,
    RedactionPolicy,
    find_personal_data,
    redact_spans,
    sanitise,
)

CARD = "4111 1111-1111 1111"
OVERLAPPING = "+10.20.30.40, 4111111111111111@example.org!"
EDGE_CASES = [
    "a@b.c_d@e.f x@y @z.z q@r.s.@t.u",
    "\U0001f600é 1.2.3.4.5.6.7.8 256.1.1.1.1 0000255.01.2.3 1.2.3 9.9.9.99999999999999999999999",
    f"{CARD}, {CARD} 1, 4111111111111112, 4111  1111 1111 1111, 0000000000000000000",
    "+1 (555) 010-0199. +1234567 +12345678 +1234567890123456 ++49.30.1234.567",
    OVERLAPPING,
    "1" * 20_000 + " " + "a@b" + ".c" * 20_000 + " +1" + " " * 20_000,
]


def test_sample_pii_spans_match_reference(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_corpus(sample_dir):
        row, spans = rows_by_id.pop(doc.doc_id), plain.find_pii_entities(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.spans.split(",term:")[0] == serialized_spans
    assert not rows_by_id


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_cases_and_random_text_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "1.",
        "300.",
        ".",
        " ",
        "-",
        "+",
        "(",
        "@",
        "a",
        "b.",
        "é\n",
        "_",
        CARD,
    ]
    texts = EDGE_CASES + ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    docs = EDGE_CASE_DOCS + [Doc(100, text) for text in texts + texts[:3]]
    result_df = find_personal_data(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    result_df = result_df.withColumn(
        "clean", redact_spans(F.col("text"), F.col("spans"))
    )

    rows = check_and_drop_conflicting_columns(result_df)
    assert len(rows) == len(docs)
    for row in rows:
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "term"
        ]
        assert sorted(spans) == sorted(plain.find_pii_entities(row["text"]))
        assert (row["clean"] == row["text"]) == (not spans)
    assert [row["clean"] for row in rows if row["text"] == OVERLAPPING] == [
        "[PHONE], [EMAIL]!"
    ]


def test_redacting_long_contact_list_preserves_text_between_emails(spark):
    line = "\ufeff\U0001f600 \x00 {}\ufeff\ufffe;\n"
    docs = [Doc(1, line.format("kim@example.org") * 50_000), Doc(2, "kim@example.org")]
    redacted = {
        row.doc_id: row.text for row in sanitise(create_docs_df(spark, docs)).collect()
    }
    assert redacted == {1: line.format("[EMAIL]") * 50_000, 2: "[EMAIL]"}


@pytest.mark.parametrize(
    ("needs_second_text", "name"), [(True, "Zebedee"), (False, "[TERM]")]
)
def test_sensitive_terms_are_generalised_or_redacted(spark, needs_second_text, name):
    expected_by_text = {
        "Ask Harlowe of Quixby at hq@example.org today": "Ask Har* of [TERM] at [EMAIL] today",
        "HQ@example.org is Harlowe, Quixby.": "[EMAIL] is Har*, [TERM].",
        "Zebedee is at +1 555 010 0199": f"{name} is at [PHONE]",
        "Ask of the hard harvest today, as is. " * 30
        + "at " * 50
        + generate_text(1, 500): None,
    }
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate([*expected_by_text, *expected_by_text, None])
    ]
    policy = RedactionPolicy(needs_second_text=needs_second_text)
    redacted = {
        row.doc_id: row.text
        for row in sanitise(create_docs_df(spark, docs), policy).collect()
    }
    assert redacted == {
        doc.doc_id: expected_by_text.get(doc.text) or doc.text for doc in docs
    }
