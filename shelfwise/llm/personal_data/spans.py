"""Detect and redact personal data spans. All text processing runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    nvl2,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfwise.llm.documents import sanitize_text
from shelfwise.llm.expressions import (
    let,
    merge_overlapping_spans,
    preceding_max_stop,
    replace_spans,
)
from shelfwise.llm.personal_data import labelers
from shelfwise.llm.personal_data.kinds import (
    EXTENDED_ENTITY_TYPES,
    BASE_ENTITY_TYPES,
    ENTITY_TYPES,
)
from shelfwise.llm.personal_data.label_model import SpanClassifier, fit_span_classifier
from shelfwise.operators.joins import materialize_for_join
from shelfwise.sources.scratch import materialize

MIN_PROBABILITY = 0.6

_CONTEXT_CHARS = 48
_EXTENDED_SEARCH_KEY = "added"
_EXTENDED_PATTERN = rf"(?<![\p{{L}}0-9_-])(?:{'|'.join(kind.pattern for kind in EXTENDED_ENTITY_TYPES)})(?![\p{{L}}0-9])"
# Prefilter: substrings that an entity type requires, much cheaper to check than its regex.
_REQUIRED_SUBSTRINGS = {"email": "@", "phone": "+"}


def fit_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the labeler reliabilities and span classifier on a corpus, for reuse on other corpora."""
    return _fit_on_candidates(_extract_candidates(docs))


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by entity type and position.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag.
    Base spans of different types may overlap; extended spans never overlap another span. Null or
    empty texts have no spans. Duplicate rows and rows with a null id are scanned like any other.
    """
    type_order = array_position(
        lit([kind.name for kind in ENTITY_TYPES]), col("kind")
    ).alias("order")
    sorted_spans = sort_array(
        collect_list(struct(type_order, "kind", "start", "end", "base"))
    )
    spans = _select_accepted_spans(docs, classifier, min_probability).groupBy("row")
    spans = spans.agg(
        transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans")
    )
    joined = docs.select(_row_key()).join(
        materialize_for_join(spans, size("spans") + 1), "row", "left"
    )
    return joined.select("row.doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each detected span in ``text`` with an entity type placeholder, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and take the first span's
    type. Null texts and texts with no spans are unchanged.
    """
    spans = _select_accepted_spans(docs, classifier, min_probability).select(
        "row",
        (col("stop_byte") - col("bytes")).alias("start"),
        col("stop_byte").alias("stop"),
        concat(lit("["), upper("kind"), lit("]")).alias("filler"),
    )
    redactions = materialize_for_join(
        merge_overlapping_spans(spans, "row"), size("cuts") + 1
    )
    joined = docs.select(_row_key(), "text", struct("*").alias("whole")).join(
        redactions, "row", "left"
    )
    redacted_text = nvl2("cuts", replace_spans(sanitize_text(), col("cuts")), "text")
    return joined.select(
        *(
            (redacted_text if name == "text" else col("whole")[name]).alias(name)
            for name in docs.columns
        )
    )


def _row_key() -> Column:
    """Build a join key that matches only rows with the same text, even with null or duplicate ids."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("digest")).alias("row")


def _get_left_context(spans: Column, gaps: Column, index: Column) -> Column:
    """Return the characters preceding a match, including any earlier matches.

    The context is assembled backwards, since seeking to an offset would rescan the text from the
    start.
    """

    def take_suffix(text: Column) -> Column:
        return right(text, lit(_CONTEXT_CHARS))

    def is_short(context: Column) -> Column:
        return length(context) < _CONTEXT_CHARS

    def prepend_match(context: Column, prev_index: Column) -> Column:
        extended = take_suffix(concat(gaps[prev_index], spans[prev_index], context))
        return when(is_short(context), extended).otherwise(context)

    def build_context(gap: Column) -> Column:
        prev_indices = sequence(index - 1, greatest(index - _CONTEXT_CHARS, lit(0)))
        return when(
            (index > 0) & is_short(gap), aggregate(prev_indices, gap, prepend_match)
        ).otherwise(gap)

    return let(take_suffix(gaps[index]), build_context)


def _extract_matches(text: Column, search_key: str, pattern: str) -> Column:
    """Extract regex matches, each with its context and end offset from the previous match's end."""

    def build_match_structs(spans: Column, gaps: Column) -> Column:
        return transform(
            spans,
            lambda span, index: struct(
                lit(search_key).alias("search"),
                index.alias("place"),
                span.alias("span"),
                _get_left_context(spans, gaps, index).alias("before"),
                left(gaps[index + 1], lit(1)).alias("after"),
                (length(gaps[index]) + length(span)).alias("step"),
                (octet_length(gaps[index]) + octet_length(span)).alias("byte_step"),
            ),
        )

    def add_context(spans: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_match_structs(spans, gaps)
        )
        return when(size(spans) > 0, match_structs)

    matches = let(regexp_extract_all(text, lit(pattern), 0), add_context)
    return when(text.contains(_REQUIRED_SUBSTRINGS.get(search_key, "")), matches)


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Materialize candidate spans with their offsets, votes and shape features, but no text."""
    patterns = {
        **{kind.name: kind.pattern for kind in BASE_ENTITY_TYPES},
        _EXTENDED_SEARCH_KEY: _EXTENDED_PATTERN,
    }

    def extract_all_matches(text: Column) -> Column:
        matches = (
            _extract_matches(text, search_key, pattern)
            for search_key, pattern in patterns.items()
        )
        return flatten(array_compact(array(*matches)))

    span = col("span")
    is_base = col("search") != _EXTENDED_SEARCH_KEY
    extended_type_cases = [
        when(span.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in EXTENDED_ENTITY_TYPES
    ]
    candidates = (
        docs.select(
            _row_key(), let(sanitize_text(), extract_all_matches).alias("matches")
        )
        .select("row", inline_outer("matches"))
        .filter(span.isNotNull())
        .withColumns(
            {
                "base": is_base,
                "kind": coalesce(when(is_base, col("search")), *extended_type_cases),
            }
        )
        .withColumns(
            {**labelers.build_labeler_votes(), **labelers.build_shape_features()}
        )
        .withColumns({"chars": length(span), "bytes": octet_length(span)})
        .drop("span", "before", "after")
        .distinct()
    )
    cumulative_window = Window.partitionBy("row", "search").orderBy("place")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end, stop_byte = (
        F.sum(delta_col).over(cumulative_window) for delta_col in ("step", "byte_step")
    )
    with_offsets = candidates.withColumns(
        {"end": end, "stop_byte": stop_byte.cast("int")}
    )
    return materialize(with_offsets.withColumn("start", col("end") - col("chars")))


def _fit_on_candidates(candidates: DataFrame) -> SpanClassifier:
    type_names = [kind.name for kind in ENTITY_TYPES]
    return fit_span_classifier(
        candidates,
        type_names,
        [*labelers.build_labeler_votes()],
        [*labelers.build_shape_features()],
    )


def _select_accepted_spans(
    docs: DataFrame, classifier: SpanClassifier | None, min_probability: float
) -> DataFrame:
    """Return valid base spans, plus extended spans that meet the threshold and overlap none of them."""
    candidates = _extract_candidates(docs)
    meets_threshold = (
        classifier or _fit_on_candidates(candidates)
    ).probability() >= min_probability
    is_base = col("base")
    spans = candidates.filter(
        when(is_base, col("form") == 1).otherwise(meets_threshold)
    )
    # Reverse the order and negate offsets to reuse the overlap check for base spans that start later.
    forward_window = Window.partitionBy("row").orderBy("start", desc("base"))
    backward_window = Window.partitionBy("row").orderBy(desc("start"), desc("base"))
    overlaps_left = preceding_max_stop(when(is_base, col("end")), forward_window) > col(
        "start"
    )
    overlaps_right = preceding_max_stop(
        when(is_base, -col("start")), backward_window
    ) > -col("end")
    flagged = spans.withColumn(
        "touches", coalesce(overlaps_left | overlaps_right, lit(False))
    )
    return flagged.filter(is_base | ~col("touches"))
