"""Mix data sources to target weights using only built-in DataFrame functions.

Each source gets a target word count, which is filled with full epochs first. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is
an exponential variate divided by its quality, and documents are selected in key order while their
cumulative size fits the budget.

To avoid sorting an entire source, keys are bucketed into narrow ordered ranges (*bands*). Per-band
totals identify the band where the budget runs out, and only that band is sorted. This yields one
cutoff key per source, so texts are shuffled only if the source table is too large to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    materialize_lookup_table,
    text_or_empty,
    temp_column_name,
    with_lookup,
)
from touchline.llm.words import WORD_PATTERN
from touchline.operators.ordered import with_running_totals
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 1e-6

# Bands per unit of log(key). No band is expected to hold more than 0.15% of a source.
_BAND_DENSITY = 256


def prose_ratio() -> Column:
    """Return a simple quality score: the fraction of text bytes that are letters or whitespace."""
    non_prose_bytes = F.octet_length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", ""))
    return 1 - F.try_divide(non_prose_bytes, F.octet_length("text"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` (words) and ``copies``, and per-source ``source_size`` and ``target``.

    ``weights`` is either a mapping from ``source`` to weight (unlisted sources get zero) or a
    sequence that is cycled over the sources in ascending order. Null counts as a source and sorts
    last. The total budget is ``budget`` times the corpus word count. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to other sources by weight.

    Documents are never split, so a source can miss its target by up to half a document. ``quality``
    defaults to :func:`prose_ratio`; nulls and values below :data:`MIN_QUALITY` are clamped to that
    minimum. Sampling keys are hashes of ``seed``, id and text, so results are deterministic, null
    ids are safe, and duplicate rows are selected or skipped together. Documents with no words,
    including null texts, get zero copies.
    """
    plan_col = temp_column_name()
    planned = _with_mix_plan(docs, plan_col, weights, budget, max_epochs, quality, seed)
    fields = ("size", "source_size", "target", "copies")
    return planned.withColumns(
        {field: F.col(plan_col)[field] for field in fields}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by :func:`plan_mix`."""
    plan_col = temp_column_name()
    planned = _with_mix_plan(docs, plan_col, weights, budget, max_epochs, quality, seed)
    copies = F.array_repeat(F.lit(True), F.col(plan_col)["copies"])
    return planned.withColumn(plan_col, F.explode(copies)).drop(plan_col)


def _with_mix_plan(
    docs: DataFrame,
    plan_col: str,
    weights: Weights,
    budget: float,
    max_epochs: float,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    key = _sampling_key(prose_ratio() if quality is None else quality, seed).alias(
        "key"
    )
    with scratch_scope() as keep:
        doc_keys = materialize(docs.select("source", word_count, key))
        sources = _compute_source_targets(doc_keys, weights, budget, max_epochs)
        sources, metrics = materialize_and_measure(
            _with_sampling_cutoffs(sources, doc_keys),
            size=F.sum(ROW_BYTES + _source_name_bytes("source")),
        )
        sources = broadcast_if_small(keep(sources), metrics["size"])

    def build_plan(source: Column) -> dict[str, Column]:
        doc = F.col(plan_col)
        extra_copy = F.when(doc["key"] <= source["cut_off"], 1).otherwise(0)
        copies = F.when(doc["size"] > 0, source["epochs"] + extra_copy).otherwise(0)
        fields = {
            "size": doc["size"],
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": copies.cast("int"),
        }
        return {
            plan_col: F.struct(*(value.alias(field) for field, value in fields.items()))
        }

    return with_lookup(
        docs.withColumn(plan_col, F.struct(word_count, key)),
        F.col("source"),
        sources,
        build_plan,
    )


def _source_name_bytes(source_col: str) -> Column:
    return F.zeroifnull(F.octet_length(source_col))


def _sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return -F.log((hash_bits + 0.5) / 2.0**52) / F.least(weight, F.lit(1e100))


def _compute_source_targets(
    doc_keys: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, number of full ``epochs`` and ``remainder`` to sample.

    Uses water-filling: sources reach their caps in order of ``limit / weight``. Each source's
    candidate level is the budget left after capping all earlier sources, divided by the remaining
    weight. The highest candidate is the final fill level.
    """
    source_sizes = doc_keys.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(0).alias("all")
    )
    sources = _with_weight(materialize(source_sizes), weights)
    sources, totals = materialize_and_measure(
        sources.withColumn("limit", float(max_epochs) * F.col("source_size")),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    order_by = [F.try_divide("limit", "weight").asc_nulls_last(), "source"]
    running_totals = {"limits": F.col("limit"), "weights": F.col("weight")}
    candidate_level = F.try_divide(
        budget * (totals["words"] or 0) - F.col("limits") + F.col("limit"),
        (totals["weight"] or 0) - F.col("weights") + F.col("weight"),
    )
    cumulative = with_running_totals(
        sources.filter("weight > 0"), ["all"], order_by, running_totals
    )
    fill_level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return materialize(
        sources.withColumn("target", F.least("limit", fill_level * F.col("weight")))
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("remainder", F.expr("target - epochs * source_size"))
        .select("source", "source_size", "target", "epochs", "remainder")
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("weights must be given and cannot be negative")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(s), v) for s, v in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    order_by = [F.asc_nulls_last("source")]
    numbered = with_running_totals(sources, ["all"], order_by, {"number": F.lit(1)})
    weight_index = ((F.col("number") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", F.get(F.lit(values), weight_index))


def _with_sampling_cutoffs(sources: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Add ``cut_off``, the largest sampling key that gets an extra copy, or null if none does."""
    source = F.col("source")
    banded = doc_keys.withColumn("band", F.floor(F.log("key") * _BAND_DENSITY))
    preceding_window = Window.partitionBy("source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = (
        banded.groupBy("source", "band")
        .agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .withColumn(
            "spent", F.zeroifnull(F.sum("size").over(preceding_window.orderBy("band")))
        )
        .withColumn("key_before", F.max("key").over(preceding_window.orderBy("band")))
    )
    cutoff_bands = materialize_lookup_table(
        with_lookup(
            bands,
            source,
            sources,
            lambda row: {"room": row["remainder"] - F.col("spent")},
        )
        .filter("room > 0 AND room <= size")
        .selectExpr("struct(source, band) AS place", "room", "key_before"),
        _source_name_bytes("place.source"),
    )
    cutoffs = (
        banded.join(cutoff_bands, F.expr("struct(source, band) = place"))
        .groupBy("source", "room", "key_before", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "spent", F.zeroifnull(F.sum("size").over(preceding_window.orderBy("key")))
        )
        .groupBy("source")
        .agg(F.expr("max(IF(spent + size / 2 <= room, key, key_before)) AS key"))
    )
    return with_lookup(sources, source, cutoffs, lambda row: {"cut_off": row["key"]})
