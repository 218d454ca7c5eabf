"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


SCHEMA = pa.schema(zip(Doc._fields, [pa.int64(), *[pa.string()] * 3, pa.int64()]))

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key node leader count first digest starts ends rank hash start end kind value weight band "
    "token label text_hash place range topic cell tile trip _position _salt _slice a.b"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate random words with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(alphabet, k=rng.randrange(1, 12)))
        + rng.choice(" " * 15 + "\n")
        for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\r\n\x0b\x0c"),
    Doc(4, "One"),
    Doc(5, "oNE\n", None),
    Doc(6, "É two words \x00 \U0001f600", source=None),
    Doc(7, "é two words \x00 \U0001f600", source=""),
    Doc(8, "12 -- 34"),
    Doc(-(2**63), generate_text(1, 70)),
    Doc(2**63 - 1, generate_text(1, 70), source="books"),
    Doc(10, generate_text(2, 60)),
    Doc(10, generate_text(2, 60)),
    Doc(11, generate_text(3, 60)),
    Doc(11, generate_text(3, 55) + " " + generate_text(4, 60)),
    Doc(None, generate_text(2, 60)),
    Doc(None, generate_text(5, 60)),
    Doc(None, None, None, None),
    Doc(12, generate_text(5, 58), source="books"),
    Doc(13, generate_text(6, 30_000)),
    Doc(
        14,
        replace_random_words(generate_text(6, 30_000), 1, 100)
        + " write to kim@example.org",
    ),
    Doc(15, "w" * 3000 + "a"),
    Doc(16, "w" * 3000 + "b"),
]


def to_arrow_table(docs: Iterable[Doc]) -> pa.Table:
    """Convert documents to an Arrow table."""
    return pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    return spark.createDataFrame(to_arrow_table(docs)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names that operators must tolerate and leave unchanged."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    assert len(set(df.columns)) == len(df.columns)
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert all(row.pop(name) == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def select_columns(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Select columns from collected rows and sort the result deterministically."""
    return sort_rows(tuple(row[column] for column in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir: Path, docs: Iterable[Doc]) -> str:
    """Write a ``documents`` table to ``data_dir`` and return the directory path."""
    pq.write_table(to_arrow_table(docs), data_dir / "documents.parquet")
    return str(data_dir)


def read_corpus(data_dir: str) -> list[Doc]:
    """Read the ``documents`` table from ``data_dir``."""
    return [
        Doc(**row) for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
