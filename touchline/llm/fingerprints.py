"""Homomorphic multiset hashing of a text's paragraphs, using only built-in Spark functions.

Each paragraph (non-empty line) is hashed to a wide vector, and the fingerprint is the sum of these
vectors modulo 2**32 (Bellare and Micciancio, 1997). It therefore depends on paragraph counts but
not on their order, and can be updated incrementally without rereading the rest of the text.

The first lanes hold the paragraph's SHA-512 digest, making accidental collisions negligible. The
rest hold +1 or -1, so the cosine similarity of two fingerprints estimates their paragraph overlap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import temp_column_name

DIGEST_LANES = 16
SIGN_LANES = 64
LANES = DIGEST_LANES + SIGN_LANES
MODULUS = 2**32


def fingerprint(text: Column) -> Column:
    """Hash a text to :data:`LANES` integers, all zero if it is null or has no paragraphs."""

    def hash_paragraph(paragraph: Column) -> Column:
        return F.struct(
            F.sha2(paragraph, 512).alias("hex"), F.xxhash64(paragraph).alias("bits")
        )

    def accumulate(acc: Column, hashes: Column) -> Column:
        def get_increment(index: Column) -> Column:
            digest = F.conv(F.substring(hashes["hex"], 8 * index + 1, 8), 16, 10).cast(
                "long"
            )
            sign = 2 * F.getbit(hashes["bits"], index - DIGEST_LANES) - 1
            return F.when(index < DIGEST_LANES, digest).otherwise(sign)

        return F.transform(acc, lambda lane, index: lane + get_increment(index))

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        F.transform(paragraphs, hash_paragraph),
        zeros,
        accumulate,
        lambda sums: F.transform(sums, _wrap_uint32),
    )


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after inserting ``paragraphs`` anywhere in the text."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda current, added: _wrap_uint32(current + added),
    )


def delete(lanes: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after removing ``paragraphs`` from the text."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda current, removed: _wrap_uint32(current - removed),
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in [0, 1], with an error of about 1/8. Identical fingerprints score exactly 1,
    and an empty text scores 0 against any non-empty text.
    """

    def dot(left: Column, right: Column) -> Column:
        sign_lanes = [
            F.slice(lanes, DIGEST_LANES + 1, SIGN_LANES) for lanes in (left, right)
        ]
        products = F.zip_with(*sign_lanes, lambda a, b: _to_signed(a) * _to_signed(b))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    norm_product = F.sqrt(dot(first, first) * dot(second, second))
    similarity = F.greatest(F.try_divide(dot(first, second), norm_product), F.lit(0.0))
    return F.when(first == second, 1.0).otherwise(F.least(similarity, F.lit(1.0)))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    return F.lower(
        F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 8, "0")), "")
    )


def with_fingerprints(
    docs_df: DataFrame, versions: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and optionally compare it with other text columns.

    ``versions`` maps labels to text columns. Each entry adds ``<label>_fingerprint`` and its
    :func:`estimate_similarity` score as ``near_<label>``. Rows are processed independently, so
    ids and duplicates have no effect.
    """
    base_col = temp_column_name()
    version_cols = {label: temp_column_name() for label in versions or {}}
    temp_to_source = {base_col: "text"} | {
        temp_col: versions[label] for label, temp_col in version_cols.items()
    }
    output_cols = {"fingerprint": F.col(base_col)}
    for label, temp_col in version_cols.items():
        output_cols[f"{label}_fingerprint"] = F.col(temp_col)
        output_cols[f"near_{label}"] = estimate_similarity(
            F.col(base_col), F.col(temp_col)
        )
    # The inline generator blocks predicate pushdown, so filters on the output don't rehash texts.
    fingerprints = F.struct(
        *(
            fingerprint(F.col(source_col)).alias(temp_col)
            for temp_col, source_col in temp_to_source.items()
        )
    )
    return (
        docs_df.select("*", F.inline(F.array(fingerprints)))
        .withColumns(output_cols)
        .drop(*temp_to_source)
    )


def combine_fingerprints(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one ``fingerprint`` per group, such as a shard or a whole corpus."""
    sums = [
        F.sum(F.col("fingerprint")[lane].cast("decimal(20)")) for lane in range(LANES)
    ]
    lanes = [F.zeroifnull(total % MODULUS).cast("long") for total in sums]
    return df.groupBy(*group_cols).agg(F.array(*lanes).alias("fingerprint"))


def _wrap_uint32(lane: Column) -> Column:
    return lane.bitwiseAND(MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return (_wrap_uint32(lane + MODULUS // 2) - MODULUS // 2).cast("double")
