"""Tests for the algebraic properties of homomorphic fingerprints."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm.fingerprints import (
    DIGEST_LANES,
    LANES,
    to_hex,
    combine_fingerprints,
    delete,
    fingerprint,
    add_paragraphs,
    with_fingerprints,
)


def of(text: str | None):
    return fingerprint(F.lit(text).cast("string"))


def test_edge_case_fingerprints_equal_sum_of_paragraph_digests(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    rows = check_and_drop_conflicting_columns(
        with_fingerprints(docs_df, {"self": "text"})
    )
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        digest_sum = np.zeros(DIGEST_LANES, np.uint32)
        for paragraph in filter(None, (row["text"] or "").split("\n")):
            digest_sum += np.frombuffer(
                hashlib.sha512(paragraph.encode()).digest(), ">u4"
            )
        assert row["fingerprint"][:DIGEST_LANES] == digest_sum.tolist()
        assert row["near_self"] == 1


def test_fingerprint_ignores_order_and_supports_incremental_updates(spark):
    checks_df = spark.range(1).select(
        of("a\nb\nc") == of("c\n\na\nb\n"),
        of("a\nb") != of("a\nb\nb"),
        of("ab") != of("a\nb"),
        add_paragraphs(of("a\nc"), F.lit("b\nb")) == of("a\nb\nb\nc"),
        delete(of("a\nb\nb\nc"), F.lit("c\nb")) == of("a\nb"),
        delete(of("a"), F.lit("a")) == of(None),
        to_hex(of("")) == "0" * 8 * LANES,
        F.length(to_hex(of("a"))) == 8 * LANES,
    )
    assert list(checks_df.first()) == [True] * 8


def test_similarity_approximates_paragraph_overlap(spark):
    def make_text(doc_id: int, start: int) -> str:
        return "\n".join(f"{doc_id} {line}" for line in range(start, start + 40))

    pairs = [
        (shift, make_text(n, 0), make_text(n, shift))
        for n in range(30)
        for shift in (4, 20, 40)
    ]
    pairs.append((99, "a", None))
    pairs_df = spark.createDataFrame(pairs, "shift int, text string, other string")
    similarity_df = with_fingerprints(pairs_df, {"other": "other"})
    means = dict(similarity_df.groupBy("shift").avg("near_other").collect())
    assert means == pytest.approx({4: 0.9, 20: 0.5, 40: 0, 99: 0}, abs=0.08)


def test_combined_fingerprint_matches_concatenated_documents(spark):
    docs_df = create_docs_df(spark, [Doc(1, "a\nb"), Doc(2, None), Doc(3, "c\na")])
    combined_df = combine_fingerprints(with_fingerprints(docs_df))
    assert combined_df.select(F.col("fingerprint") == of("a\na\nb\nc")).first()[0]
