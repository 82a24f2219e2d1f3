"""Parallel reads of large CSV files whose values may contain line breaks.

Spark reads a multiline file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted value. Instead, we evaluate each split for both starting states and
chain the results to find the record boundaries. The file is then copied into parts that end on
those boundaries, which the standard parser can read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    first,
    format_string,
    last,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_count,
    row_number,
    struct,
    when,
)

from shelfwise.operators.joins import materialize_for_join
from shelfwise.sources.files import file_sizes
from shelfwise.sources.scratch import scratch_path

# A quote opens a quoted value only at the start of a cell. Elsewhere it is a literal character.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
_ENDS_OUTSIDE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_SPLIT = ["file", "start"]
# Break-even point: copying costs about as much as reading this many splits in one task.
_SPLITS_PER_FILE = 3


def cell_count(record: Column) -> Column:
    """Count the cells in a raw CSV record."""
    return regexp_count(concat(record, lit(",")), lit(rf"\G{_CELL},"))


def ensure_splittable(
    spark: SparkSession, paths: Sequence[str], job_bytes: int = 0
) -> list[str]:
    """Return paths to the same records, splitting the files if any would cause a straggler task.

    Args:
        job_bytes: Total input size of the job, if ``paths`` is only a subset of its input. A file
            no larger than one core's share of that total does not need splitting.
    """
    sizes = [size for path in paths for size in file_sizes(spark, path)]
    sql_conf = spark._jsparkSession.sessionState().conf()
    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = sum(sizes) / cores
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )
    if max(sizes, default=0) <= max(_SPLITS_PER_FILE * split_bytes, job_bytes / cores):
        return list(paths)
    return [cut_between_records(spark, paths)]


def cut_between_records(spark: SparkSession, paths: Sequence[str]) -> str:
    """Copy files into roughly split-sized parts, each with a header, and return a glob for them.

    Sorting the parts by name preserves the original file and record order.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    splits_df = materialize_for_join(_find_record_starts(lines_df))
    part = when(col("line") >= col("own_from"), col("part")).otherwise(
        col("part_before")
    )
    body_df = lines_df.join(splits_df.drop("header"), _SPLIT).select(
        part.alias("part"), *lines_df.columns[1:]
    )
    headers_df = splits_df.filter("start > 0 AND part IS NOT NULL")
    headers_df = headers_df.select("part", lit(-1), lit(0), "header")
    folder = scratch_path(spark, "parts")
    sorted_df = (
        body_df.union(headers_df)
        .repartition("part")
        .sortWithinPartitions("part", "start", "line")
    )
    sorted_df.select("part", "value").write.partitionBy("part").text(
        folder, lineSep="\n"
    )
    return f"{folder}/part=*/*.txt"


def _find_record_starts(lines_df: DataFrame) -> DataFrame:
    """Find each split's first record boundary and the output parts its lines belong to."""
    value, line = col("value"), col("line")
    has_quote = value.contains('"')
    opens_quote = has_quote & ~value.rlike(_ENDS_OUTSIDE)
    closes_quote = has_quote & concat(lit('"'), value).rlike(_ENDS_OUTSIDE)
    flagged_df = lines_df.select(
        "*", opens_quote.alias("opens"), closes_quote.alias("closes")
    )
    # A line that only opens or only closes a quote sets the quote state. Doing both toggles it.
    opens_quote = col("opens")
    closes_quote = col("closes")
    splits_df = flagged_df.groupBy(*_SPLIT).agg(
        F.min(struct("line", "value")).alias("first"),
        F.max(line).alias("last"),
        F.min(when(closes_quote, line)).alias("closing"),
        F.max(when(opens_quote != closes_quote, struct("line", "opens"))).alias(
            "settled"
        ),
        collect_list(when(opens_quote & closes_quote, line)).alias("flipping"),
    )
    toggle_count = F.size(
        F.filter("flipping", lambda x: x > nvl("settled.line", lit(-1)))
    )
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_previous_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True).over(preceding_window)

    splits_df = splits_df.withColumn("flips", toggle_count)
    splits_df = splits_df.withColumn(
        "before", nvl(F.sum("flips").over(preceding_window), lit(0))
    )
    base_state = get_previous_non_null(col("settled.opens").cast("int") + col("before"))
    starts_in_quotes = (nvl(base_state, lit(0)) + col("before")) % 2 == 1
    first_record_line = when(starts_in_quotes, col("closing") + 1).otherwise(
        col("first.line")
    )
    # This unpartitioned window is safe: it processes one row per split, not per line.
    part_id = format_string("%09d", row_number().over(Window.orderBy(*_SPLIT)))
    return (
        splits_df.withColumn("own_from", first_record_line)
        .withColumn("part", when(col("own_from") <= col("last"), part_id))
        .select(
            *_SPLIT,
            "own_from",
            "part",
            get_previous_non_null(col("part")).alias("part_before"),
            first("first.value").over(file_window).alias("header"),
        )
    )
