"""Edit-distance similarity self-join that uses blocking to avoid comparing all pairs.

If a text is split into ``max_edits + 1`` segments, at least one appears unchanged and at nearly the
same position in any similar text (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore
serve as blocking keys. Shared boilerplate often produces oversized blocks, but removing the shared
segment preserves the edit distance, so these are split again by the same rule until all blocks are
small. There are no false negatives, and texts are compared in full regardless of length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize, materialize_and_measure

# A block is compared once its smaller side (patterns or probes) has at most this many texts, which
# keeps the number of comparisons linear in the block size.
BLOCK_SIDE_LIMIT = 32


def find_similar_texts(
    texts: DataFrame, max_edits: int, block_side_limit: int = BLOCK_SIDE_LIMIT
) -> DataFrame:
    """Pair distinct ``text`` values per ``scope`` with Levenshtein distance up to ``max_edits``.

    Returns ``scope``, ``text_a``, ``text_b`` and ``edits``, with one row per unordered pair. Every
    text is also paired with itself.
    """
    distinct_texts = texts.select("scope", "text").distinct()
    indexed_texts = materialize(
        distinct_texts.withColumn("text_no", F.monotonically_increasing_id())
    )
    candidates = _generate_candidate_pairs(
        _block_by_length(indexed_texts, max_edits), max_edits, block_side_limit
    )
    left_texts = indexed_texts.toDF("scope", "text_a", "first_no")
    right_texts = indexed_texts.select("text", "text_no").toDF("text_b", "second_no")
    return (
        candidates.join(left_texts, "first_no")
        .join(right_texts, "second_no")
        .select(
            "scope", "text_a", "text_b", F.levenshtein("text_a", "text_b", max_edits)
        )
        .toDF("scope", "text_a", "text_b", "edits")
        .filter(F.col("edits") >= 0)
        .union(indexed_texts.select("scope", "text", "text", F.lit(0)))
    )


def _block_by_length(indexed_texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each text to its length block as a pattern, and to that and shorter ones as a probe.

    ``extra`` is the probe's length minus the block's pattern length, and is null for patterns.
    """
    length_diffs = F.array(
        F.lit(None).cast("int"), *(F.lit(diff) for diff in range(max_edits + 1))
    )
    return (
        indexed_texts.withColumn("extra", F.explode(length_diffs))
        .withColumn("size", F.length("text") - F.zeroifnull("extra"))
        .filter(F.col("size") >= 0)
        .withColumn("block", F.xxhash64("scope", "size"))
        .select("text_no", "extra", "block", "size", F.col("text").alias("rest"))
    )


def _generate_candidate_pairs(
    entries: DataFrame, max_edits: int, block_side_limit: int
) -> DataFrame:
    candidates = None
    while True:
        entries = materialize(_split_blocks(entries, max_edits))
        oversized_blocks, metrics = materialize_and_measure(
            _find_oversized_blocks(entries, max_edits, block_side_limit),
            blocks=F.count("*"),
        )
        pairs = _pairs_in_blocks(entries.join(oversized_blocks, "block", "left_anti"))
        candidates = pairs if candidates is None else candidates.union(pairs)
        if not metrics["blocks"]:
            return candidates.distinct()
        entries = entries.join(oversized_blocks, "block", "left_semi")


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-block for every segment it could share with a similar text.

    Segment n only needs to be matched with at most n edits before it and the remaining edits after
    it, which gives lower and upper bounds on its shift within a probe.
    """
    num_segments = max_edits + 1
    segment_shifts = [
        f"({n}, {shift})" for n in range(num_segments) for shift in range(-n, n + 1)
    ]
    return (
        entries.selectExpr(
            "*", f"inline(array({', '.join(segment_shifts)})) AS (piece, shift)"
        )
        .filter(
            f"IF(extra IS NULL, shift = 0, abs(extra - shift) <= {max_edits} - piece)"
        )
        .selectExpr(
            "*",
            f"int(size * piece div {num_segments}) + shift AS start",
            f"int(size * (piece + 1) div {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= size + coalesce(extra, 0)")
        .selectExpr(
            "text_no",
            "extra",
            "xxhash64(block, piece, substr(rest, start + 1, stop - start)) AS block",
            "size - (stop - start) AS size",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _find_oversized_blocks(
    entries: DataFrame, max_edits: int, block_side_limit: int
) -> DataFrame:
    """Return blocks with too many patterns and too many probes, and enough text left to split."""
    smaller_side = F.least(F.count("extra"), F.count("*") - F.count("extra"))
    return (
        entries.filter(F.col("size") > max_edits)
        .groupBy("block")
        .agg(smaller_side.alias("smaller_side"))
        .filter(F.col("smaller_side") > block_side_limit)
        .select("block")
    )


def _pairs_in_blocks(entries: DataFrame) -> DataFrame:
    patterns = entries.filter(F.isnull("extra")).selectExpr(
        "block", "text_no AS pattern"
    )
    probes = entries.filter(F.isnotnull("extra")).selectExpr(
        "block", "text_no AS probe"
    )
    return (
        patterns.join(probes, "block")
        .filter(F.col("pattern") != F.col("probe"))
        .selectExpr(
            "least(pattern, probe) AS first_no", "greatest(pattern, probe) AS second_no"
        )
    )
