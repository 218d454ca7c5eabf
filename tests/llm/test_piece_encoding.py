"""Test the prefix-table encoder and its decoder against the sentencepiece library."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_corpus,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from touchline.llm import queries
from touchline.llm.piece_encoding import Codec, Tokenizer
from touchline.llm.pieces import MODEL_NAME, read_vocabulary

ALPHABETS = [" a", " ▁\t\nx", "ab", "-=*# ", "etaoinshr  ", "0123 .,"]
ALPHABETS += ["é語\U0001f600\U000e0041\x00\ufffd"]


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec():
    return Codec(read_vocabulary())


def test_codec_matches_sentencepiece_on_vocabulary_and_random_text(codec, library):
    rng = random.Random(1)
    pieces = list(read_vocabulary().pieces)
    texts = [
        "",
        "<s>",
        "</s><unk><0x41>",
        *pieces,
        *(" " * n + "x" * (n % 2) for n in range(200)),
    ]
    texts += ["".join(rng.choices(pieces, k=8)) for _ in range(20_000)]
    texts += ["".join(rng.choices(pieces, k=8)).replace(" ", "") for _ in range(10_000)]
    texts += [
        "".join(rng.choices(alphabet, k=n % 90))
        for alphabet in ALPHABETS
        for n in range(900)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=5001))
        for alphabet in ("x", "=", " ", "acgt", "-=")
    ]

    expected = library.encode(texts)
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == library.decode(expected)


def test_decoding_non_canonical_token_ids_matches_sentencepiece(codec, library):
    rng = random.Random(2)
    token_ids = [
        0,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in b" A\xc3\xa9\xe2\x96\x81\xff"),
    ]
    sequences = [
        [1] * (n % 3) + rng.choices(token_ids, k=1 + n % 7) + [2] for n in range(3000)
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == library.decode(sequences)
    edge_cases = pa.array(
        [None, [], [1, 2], [None], [-1], [32000]], pa.list_(pa.int32())
    )
    assert codec.decode(edge_cases).to_pylist() == [""] * 3 + [" ⁇ "] * 3


def test_sample_and_edge_case_digests_match_sentencepiece(
    spark, sample_dir, tmp_path, library
):
    docs = read_corpus(sample_dir) + EDGE_CASE_DOCS
    expected = []
    for doc in docs:
        token_ids = library.encode(doc.text or "")
        outputs = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(token_ids),
                *(hashlib.sha256(o).hexdigest() for o in outputs),
            )
        )
    assert_rows_equal(
        queries.piece_round_trip(spark, write_corpus(tmp_path, docs)), expected
    )


def test_column_round_trip_is_lossless(spark):
    tokenizer = Tokenizer(spark)
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    docs_df = docs_df.withColumn("again", tokenizer.decode(tokenizer.encode("text")))
    assert all(
        row["again"] == (row["text"] or "")
        for row in check_and_drop_conflicting_columns(docs_df)
    )
