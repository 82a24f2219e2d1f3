"""Column expressions and span utilities shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    from_json,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    # Aggregate an empty array: indexing a transformed array would re-derive the body's type on
    # every call.
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def literal(value: object, schema: str) -> Column:
    """Build a large literal from lists and dictionaries, sent to the JVM as one JSON string."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def preceding_max_stop(stop: Column | str, window: WindowSpec) -> Column:
    """Return the maximum ``stop`` over the preceding rows of a window."""
    return F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))


def assign_run_ids(continues_run: Column, window: WindowSpec) -> Column:
    """Assign run ids over a window, starting a new run where ``continues_run`` is false or null."""
    run_start_flag = when(continues_run, 0).otherwise(1)
    return F.sum(run_start_flag).over(window.rowsBetween(Window.unboundedPreceding, 0))


def merge_overlapping_spans(spans: DataFrame, key: str) -> DataFrame:
    """Collect each key's spans (``start``, ``stop``, ``filler``) into a sorted ``cuts`` array.

    Overlapping spans are merged into one, keeping the ``filler`` of the first.
    """
    window = Window.partitionBy(key).orderBy("start", "stop", "filler")
    flagged = spans.withColumn(
        "overlaps", col("start") < preceding_max_stop("stop", window)
    )
    merged = (
        flagged.withColumn("cut", assign_run_ids(col("overlaps"), window))
        .groupBy(key, "cut")
        .agg(
            F.min(struct("start", "filler")).alias("first"), F.max("stop").alias("stop")
        )
    )
    span_list = collect_list(struct("first.start", "stop", "first.filler"))
    return merged.groupBy(key).agg(sort_array(span_list).alias("cuts"))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each UTF-8 byte span from :func:`merge_overlapping_spans` with its ``filler``."""

    def apply_replacements(data: Column) -> Column:
        def decode_slice(start: Column, stop: Column) -> Column:
            return substring(data, start + 1, stop - start).cast("string")

        def build_segment(span: Column, index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["stop"], lit(0))
            return concat(decode_slice(start, span["start"]), span["filler"])

        tail = decode_slice(element_at(spans, -1)["stop"], length(data))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), apply_replacements)
    )
