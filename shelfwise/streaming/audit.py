"""Incremental audit report for deliveries of raw rating files, which may arrive out of order."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from shelfwise.operators import cleaning
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.reports import total
from shelfwise.session import run_in_parallel
from shelfwise.sources import csv_files, files
from shelfwise.sources.scratch import materialize
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming.runner import StreamJob, apply_batches

REPORT_SCHEMA = (
    "received_on date, clean_rows bigint, implicit_rows bigint, rejected_rows bigint, "
    "new_users bigint, new_isbns bigint, resent_rows bigint, drift double"
)
QUARANTINE_SCHEMA = (
    "received_on date, user_text string, isbn_text string, rating_text string, "
    "status string, ragged_line string"
)
FILES_PER_BATCH = 1_000

# First-seen date of each user, ISBN and user-ISBN pair, with its row count on that date.
_FIRST_SEEN_SCHEMA = "entity string, kind string, received_on date, rows bigint"
# Deltas to each date's counts. Clean row counts are broken down by rating.
_METRICS_SCHEMA = "received_on date, measure string, rating float, amount bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def audit_deliveries(
    spark: SparkSession, landing_path: str, path: str, multiline: bool = False
) -> StreamJob:
    """Watch a landing folder for rating CSV files and maintain an audit report per delivery date.

    Files need User-ID, ISBN and Book-Rating columns, in any order. The delivery date is the last
    ISO date (e.g. ``2031-05-17``) in the file's path. The report counts records by status, users
    and ISBNs first seen on that date, and rows whose user-ISBN pair was seen on an earlier date.
    ``drift`` is the Kolmogorov-Smirnov distance between the date's ratings and all earlier ones.
    Late-arriving files also correct later dates. Rejected records go to ``quarantine`` unchanged.
    """
    report_table = VersionedTable(
        spark, f"{path}/table", REPORT_SCHEMA, ("received_on",)
    )
    quarantine_table = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
    first_seen_table = VersionedTable(
        spark, f"{path}/firsts", _FIRST_SEEN_SCHEMA, ("entity", "kind")
    )
    metrics_table = VersionedTable(spark, f"{path}/tallies", _METRICS_SCHEMA)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        raw_df = _read_csv_files(spark, dict(batch_df.collect()), multiline)
        parsed_df = materialize(cleaning.coerce_ratings(raw_df))
        quarantine_table.append(cleaning.get_rejected_rows(parsed_df), version)
        status_counts_df = parsed_df.select(
            "received_on",
            F.col("status").alias("measure"),
            when(F.col("status") == cleaning.CLEAN, F.col("rating")).alias("rating"),
            lit(1).alias("amount"),
        )
        deltas_df = union_by_name(
            status_counts_df, _update_first_seen(parsed_df, first_seen_table, version)
        )
        metrics_df = deltas_df.groupBy("received_on", "measure", "rating").agg(
            F.sum("amount").alias("amount")
        )
        metrics_table.append(metrics_df, version)
        report_table.upsert(_build_report(metrics_table.read(version + 1)), version)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return apply_batches(
        reader.load(landing_path).select("path", "length"),
        process_batch,
        report_table,
        path,
    )


def _read_csv_files(
    spark: SparkSession, sizes: dict[str, int], multiline: bool
) -> DataFrame:
    """Read CSV files with their delivery date, grouping files that share a date and header."""
    file_groups = defaultdict(list)
    for path in sizes:
        dates = re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", path)
        if not dates:
            raise ValueError(f"The path {path} has no delivery date")
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        file_groups[
            date.fromisoformat(dates[-1]), files.first_line(spark, path)
        ].append(escaped_path)

    def read_group(group_key: tuple[date, bytes]) -> DataFrame:
        raw_df = csv_files.read_raw_cells(
            spark, file_groups[group_key], multiline, sum(sizes.values())
        )
        return raw_df.withColumn("received_on", lit(group_key[0]))

    empty_df = files.empty_table(
        spark, "user_id string, isbn string, rating string, received_on date"
    )
    return union_by_name(empty_df, *run_in_parallel(spark, read_group, file_groups))


def _update_first_seen(
    parsed_df: DataFrame, first_seen_table: VersionedTable, version: int
) -> DataFrame:
    """Upsert each entity's first-seen date and return the resulting metric deltas."""
    user_id = F.col("user_id").cast("string")
    entity_cols = {
        "user": user_id,
        "isbn": F.col("isbn"),
        "pair": concat_ws(" ", user_id, "isbn"),
    }
    entity_map = create_map(
        *(expr for kind, col in entity_cols.items() for expr in (lit(kind), col))
    )
    batch_counts_df = (
        cleaning.filter_by_status(parsed_df, cleaning.CLEAN)
        .select(explode(entity_map).alias("kind", "entity"), "received_on")
        .groupBy(*first_seen_table.key, "received_on")
        .agg(count("*").alias("rows"))
    )
    counts_df, previous_df = batch_counts_df, files.empty_table(
        parsed_df.sparkSession, _FIRST_SEEN_SCHEMA
    )
    if version > 1:
        batch_counts_df = materialize(batch_counts_df)
        previous_df = materialize(first_seen_table.read(version, keys=batch_counts_df))
        # Each entity now has about one row per date, so both aggregations can share one shuffle.
        counts_df = batch_counts_df.unionByName(previous_df).repartition(
            *first_seen_table.key
        )
        counts_df = counts_df.groupBy(*first_seen_table.key, "received_on").agg(
            F.sum("rows").alias("rows")
        )
    updated_df = materialize(
        counts_df.groupBy(*first_seen_table.key).agg(
            F.min("received_on").alias("received_on"),
            min_by("rows", "received_on").alias("rows"),
        )
    )
    first_seen_table.upsert(updated_df, version)
    amount = when(F.col("kind") == "pair", F.col("rows")).otherwise(1)
    additions_df, retractions_df = (
        df.select(
            "received_on",
            F.col("kind").alias("measure"),
            (sign * amount).alias("amount"),
        )
        for df, sign in ((updated_df, 1), (previous_df, -1))
    )
    return additions_df.union(retractions_df)


def _build_report(metrics_df: DataFrame) -> DataFrame:
    def sum_measures(*measures: str) -> Column:
        return total(when(F.col("measure").isin(*measures), F.col("amount")))

    counts_df = metrics_df.groupBy("received_on").agg(
        sum_measures(cleaning.CLEAN).alias("clean_rows"),
        sum_measures(cleaning.IMPLICIT).alias("implicit_rows"),
        sum_measures(*cleaning.REJECTED_STATUSES).alias("rejected_rows"),
        sum_measures("user").alias("new_users"),
        sum_measures("isbn").alias("new_isbns"),
        (sum_measures(cleaning.CLEAN) - sum_measures("pair")).alias("resent_rows"),
    )
    return counts_df.join(
        _compute_drift(metrics_df.filter(F.col("measure") == cleaning.CLEAN)),
        "received_on",
        "left",
    )


def _compute_drift(histograms_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each date's ratings and all earlier ones."""
    dates = [day for day, in histograms_df.select("received_on").distinct().collect()]
    dates_on_or_after = F.filter(
        lit(dates).cast("array<date>"), lambda day: day >= F.col("received_on")
    )
    is_same_day = F.col("day") == F.col("received_on")
    bins_df = (
        histograms_df.withColumn("day", explode(dates_on_or_after))
        .groupBy("day", "rating")
        .agg(
            total(when(is_same_day, F.col("amount"))).alias("own"),
            total(when(~is_same_day, F.col("amount"))).alias("earlier"),
        )
    )
    day_window = Window.partitionBy("day")
    current_cdf, baseline_cdf = (
        try_divide(
            F.sum(name).over(day_window.orderBy("rating")), F.sum(name).over(day_window)
        )
        for name in ("own", "earlier")
    )
    cdf_diffs_df = bins_df.select(
        F.col("day").alias("received_on"),
        F.abs(current_cdf - baseline_cdf).alias("gap"),
    )
    return cdf_diffs_df.groupBy("received_on").agg(F.max("gap").alias("drift"))
