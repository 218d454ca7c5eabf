"""Detect and redact PII and the terms that disclose it, using only built-in DataFrame functions.

Regexes find the *entities* to protect: email addresses, IP addresses, card numbers and phone
numbers. Masking them is not enough if a nearby word, such as a surname, rarely occurs elsewhere in
the corpus. Following Sánchez and Batet (2016), a term *t* discloses an entity *c* if

    PMI(c; t) >= disclosure * IC(c),  with  PMI = log(p(c | t) / p(c))  and  IC = -log p(c).

Here p(c) is the fraction of all term occurrences in the corpus that are near the entity, and
p(c | t) is the same fraction among occurrences of *t*. A disclosing term is generalised to a short
prefix, or fully redacted if the prefix also discloses the entity.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    text_digest,
    temp_column_name,
    with_lookup,
)
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)

# Quantifiers are possessive and matches begin only at the start of a character run, so long runs
# match in linear time without growing the stack.
PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"
SPAN_KINDS = (*PII_PATTERNS, TERM_KIND)

SPAN_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string, resume: int>>"

# Pre-filter: a text without the marker character cannot match, so the regex is skipped.
_MARKER_CHARS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_LETTERS = r"\p{L}\p{M}"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_STEM_LENGTH = 3

# Terms are counted at three generalisation levels: full term, stem, and a wildcard for all terms.
_WHOLE, _STEM, _ANY = range(3)


@dataclass(frozen=True)
class RedactionPolicy:
    """Criteria for flagging a term (a run of letters) as disclosing.

    The term must occur within ``reach`` characters of an entity and reveal at least the fraction
    ``disclosure`` of its information content. With ``needs_second_text``, they must co-occur in two
    distinct texts. This avoids false positives on rare words that are nearby by chance, but also
    misses a surname that appears only once.
    """

    disclosure: float = 0.9
    reach: int = 60
    needs_second_text: bool = False


def find_personal_data(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    output_col: str = "spans",
) -> DataFrame:
    """Add ``output_col``, an array of the text's sensitive spans sorted by ``start``.

    Offsets are zero-based code point positions, with ``end`` exclusive. Each span has a ``kind``, a
    ``replacement`` and a ``resume`` offset, where the text continues after all preceding spans.
    Each entity kind is matched independently from left to right, so different kinds may overlap.
    Matches that fail validation are dropped (IP: octets up to 255; card: 16 to 19 digits passing
    the Luhn check; phone: 8 to 15 digits).

    Terms are evaluated only near an entity, so null texts and texts without entities have no spans.
    Ids are ignored, and duplicate rows get the same spans.
    """
    with scratch_scope() as keep:
        mentions = materialize(_extract_entity_mentions(docs, policy.reach))
        entity_spans = mentions.selectExpr(
            "digest", "start", "end", "kind", "'[' || upper(kind) || ']' AS replacement"
        )
        spans = _collect_sorted_spans(
            entity_spans.unionByName(_find_disclosing_terms(docs, mentions, policy))
        )
        spans, metrics = materialize_and_measure(spans, rows=F.sum(1 + F.size("spans")))
        span_lookup = broadcast_if_small(
            keep(spans), ROW_BYTES * (metrics["rows"] or 0)
        )
    empty_spans = F.array().cast(SPAN_TYPE)
    return with_lookup(
        docs,
        text_digest(),
        span_lookup,
        lambda row: {output_col: F.coalesce(row["spans"], empty_spans)},
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the spans that :func:`find_personal_data` detects in ``text``, preserving nulls."""
    spans_col = temp_column_name()
    annotated = find_personal_data(docs, policy, spans_col)
    return annotated.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def redact_spans(text: Column, spans: Column) -> Column:
    """Return the text with each span replaced, skipping spans fully covered by earlier ones.

    The text is sliced as UTF-32, whose fixed width allows random access, so the running time is
    linear regardless of the number of spans.
    """

    def apply_replacements(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column) -> Column:
            segment = F.concat(
                decode_slice(span["resume"], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > span["resume"], segment)

        suffix = decode_slice(
            F.array_max(spans["end"]), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    redacted = F.transform(F.array(F.encode(text, "UTF-32")), apply_replacements)[0]
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _extract_entity_mentions(docs: DataFrame, context_chars: int) -> DataFrame:
    """Extract the entities in each distinct text, with their context and the text's ``copies``.

    Splitting on a pattern yields the gaps between its matches. Offsets are the cumulative sum of
    the gap and match lengths.
    """
    text, value = F.col("text"), F.col("value")
    match_exprs = [
        F.when(
            text.contains(_MARKER_CHARS[kind]),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
                F.split(text, pattern).alias("before"),
            ),
        )
        for kind, pattern in PII_PATTERNS.items()
    ]
    running_window = Window.partitionBy("digest", "kind").orderBy("number")
    return (
        docs.filter(text.rlike("[0-9@]"))
        .select(text_digest().alias("digest"), "text")
        .select("digest", F.inline(F.array(*match_exprs)))
        .filter(F.size(value) > 0)
        .withColumn("after", F.slice("before", 2, F.size(value)))
        .selectExpr(
            "digest",
            "kind",
            "posexplode(arrays_zip(value, before, after)) AS (number, m)",
        )
        .filter("m.value IS NOT NULL")
        .groupBy(
            "digest",
            "kind",
            "number",
            "m.value",
            F.length("m.before").alias("gap"),
            _extract_context(F.col("m.before"), context_chars, from_end=True).alias(
                "before"
            ),
            _extract_context(F.col("m.after"), context_chars, from_end=False).alias(
                "after"
            ),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length(value)).over(running_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length(value))
        .filter(_is_valid_entity(F.col("kind"), value))
    )


def _extract_context(gap: Column, max_chars: int, from_end: bool) -> Column:
    """Return up to ``max_chars`` characters from one end of a gap, dropping any partial term."""
    boundary_pattern = f"(?s:[{_LETTERS}]+|.)"
    if from_end:
        truncated = F.regexp_replace(
            F.right(gap, F.lit(max_chars + 1)), rf"\A{boundary_pattern}", ""
        )
    else:
        truncated = F.regexp_replace(
            F.left(gap, F.lit(max_chars + 1)), rf"{boundary_pattern}\z", ""
        )
    return F.when(F.length(gap) > max_chars, truncated).otherwise(gap)


def _is_valid_entity(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"))
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, to_luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return spans for terms that disclose a nearby entity."""
    nearby_terms = materialize(_find_nearby_terms(mentions))
    nearby_terms = nearby_terms.select(
        "*", F.posexplode(_term_forms(F.col("term"))).alias("level", "form")
    )
    text_hash = F.xxhash64("digest")
    cooccurrences = materialize(
        nearby_terms.groupBy("entity", "level", "form")
        .agg(
            F.sum("copies").alias("together"),
            (F.min(text_hash) < F.max(text_hash)).alias("recurs"),
        )
        .filter(F.col("recurs") | F.lit(not policy.needs_second_text))
        .drop("recurs")
    )
    frequencies, metrics = materialize_and_measure(
        _count_term_forms(docs).join(cooccurrences.select("form").distinct(), "form"),
        terms=F.max("frequency"),
    )
    priors = cooccurrences.filter(F.col("level") == _ANY).select(
        "entity", (F.col("together") / (metrics["terms"] or 1)).alias("prior")
    )
    pmi = F.log(F.col("together") / F.col("frequency") / F.col("prior"))
    disclosing_forms = materialize(
        cooccurrences.filter(F.col("level") != _ANY)
        .join(frequencies, "form")
        .join(priors, "entity")
        .filter((pmi > 0) & (pmi >= -policy.disclosure * F.log("prior")))
        .select("entity", "form")
    )
    replacement = F.when(F.max("level") == _STEM, "[TERM]").otherwise(
        _stem(F.col("term"))
    )
    return (
        nearby_terms.join(disclosing_forms, ["entity", "form"])
        .groupBy("digest", "start", "term")
        .agg(F.min("level").alias("level"), replacement.alias("replacement"))
        .filter(F.col("level") == _WHOLE)
        .withColumns(
            {"end": F.col("start") + F.length("term"), "kind": F.lit(TERM_KIND)}
        )
        .drop("term", "level")
    )


def _find_nearby_terms(mentions: DataFrame) -> DataFrame:
    """Return one row per ``term`` occurrence and nearby ``entity``, with the term's ``start``."""
    runs = F.regexp_extract_all("context", F.lit(f"[{_LETTERS}]+|[^{_LETTERS}]+"), 0)
    return (
        mentions.selectExpr(
            "digest",
            "copies",
            "IF(kind IN ('card', 'phone'), translate(value, ' ().-', ''), lower(value)) AS entity",
            "stack(2, start - length(before), before, end, after) AS (origin, context)",
        )
        .withColumn("runs", runs)
        .select("*", F.posexplode("runs").alias("number", "term"))
        .filter(F.col("term").rlike(f"[{_LETTERS}]"))
        .withColumn(
            "start", F.expr("origin + length(array_join(slice(runs, 1, number), ''))")
        )
        .select("digest", "copies", "entity", "start", "term")
        .distinct()
    )


def _count_term_forms(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each term ``form`` across the corpus."""
    terms = F.regexp_extract_all("text", F.lit(f"[{_LETTERS}]+"), 0)
    return (
        docs.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .count()
        .select(F.explode(_term_forms(F.col("term"))).alias("form"), "count")
        .groupBy("form")
        .agg(F.sum("count").alias("frequency"))
    )


def _term_forms(term: Column) -> Column:
    return F.array(F.lower(term), _stem(F.lower(term)), F.lit("*"))


def _stem(term: Column) -> Column:
    """Return a short prefix of the term (never the whole term), right-padded with asterisks."""
    prefix_length = F.least(F.lit(_STEM_LENGTH), F.length(term) - 1)
    return F.rpad(F.left(term, prefix_length), _STEM_LENGTH + 1, "*")


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per ``digest``, dropping term spans contained in an entity."""
    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("start", F.desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "end", "kind", "replacement", "resume")
    return (
        spans.withColumn("resume", F.zeroifnull(F.max("end").over(preceding_window)))
        .filter((F.col("kind") != TERM_KIND) | (F.col("end") > F.col("resume")))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
