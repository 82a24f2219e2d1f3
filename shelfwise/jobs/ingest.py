"""Jobs that ingest CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from shelfwise.functions.parsing import parse_whole_number
from shelfwise.functions.ratings import finite_or_null, is_valid_rating_row
from shelfwise.operators import cleaning
from shelfwise.operators.audits import validate_ratings
from shelfwise.sources import csv_files, files
from shelfwise.sources.scratch import materialize


def ingest_catalog(
    spark: SparkSession, catalog_path: str, table_path: str
) -> DataFrame:
    """Overwrite the catalog table with one title per ISBN and report duplicate ISBNs."""
    books = csv_files.read_catalog(spark, catalog_path)
    return files.write_table(cleaning.catalog_summary(books), table_path)


def ingest_raw_ratings(
    spark: SparkSession, ratings_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Parse raw ratings and route them by status, keeping the original text of invalid rows.

    Overwrites the ``table=clean``, ``table=implicit`` and ``table=quarantine`` partitions under
    ``output_path`` in a single pass. Returns all rows, read back from the output.
    """
    files.require_disjoint_paths(spark, output_path, [ratings_path])
    parsed = cleaning.coerce_ratings(
        csv_files.read_raw_ratings(spark, ratings_path, multiline)
    )
    is_valid = col("status").isin(cleaning.CLEAN, cleaning.IMPLICIT)
    routed = parsed.withColumns(
        {
            "table": when(is_valid, col("status")).otherwise("quarantine"),
            **{name: when(~is_valid, col(name)) for name in cleaning.TEXT_COLUMNS},
        }
    )
    stored = files.write_table(routed, output_path, partition_by="table")
    return stored.select("src_order", "user_id", "isbn", "rating", "status")


def import_ratings(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Import an externally prepared ratings file without dropping or truncating records.

    A single pass overwrites the ``table=loaded`` (valid rows) and ``table=quarantine`` partitions
    under ``output_path``. In quarantine, ``incomplete`` records keep their raw field values and
    ``ragged`` records (too many fields) keep their full text. Returns all records as read back.
    """
    files.require_disjoint_paths(spark, output_path, [ratings_path])
    text_cols = {
        "user_id": "user_text",
        "book_id": "book_text",
        "rating": "rating_text",
    }
    raw_ratings = csv_files.read_rating_cells(spark, ratings_path).withColumnsRenamed(
        text_cols
    )
    parsed = raw_ratings.withColumns(
        {
            "user_id": parse_whole_number(col("user_text")),
            "book_id": parse_whole_number(col("book_text")),
            "rating": finite_or_null(col("rating_text").try_cast("float")),
            "title": nullif("title", lit("")),
        }
    )
    is_valid = is_valid_rating_row().eqNullSafe(True)
    reject_reason = when(col(cleaning.RAGGED_LINE).isNull(), "incomplete").otherwise(
        "ragged"
    )
    routed = parsed.withColumns(
        {
            "status": when(is_valid, "loaded").otherwise(reject_reason),
            "table": when(is_valid, "loaded").otherwise("quarantine"),
            **{name: when(~is_valid, col(name)) for name in text_cols.values()},
        }
    )
    stored = files.write_table(routed, output_path, partition_by="table")
    return stored.select(*text_cols, "title", "status")


def validate_prepared_ratings(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Validate a prepared ratings file and write its valid rows as typed model input."""
    files.require_disjoint_paths(spark, output_path, [ratings_path])
    ratings = materialize(csv_files.read_ratings(spark, ratings_path))
    files.write_table(cleaning.to_model_input(ratings), output_path)
    return validate_ratings(ratings)
