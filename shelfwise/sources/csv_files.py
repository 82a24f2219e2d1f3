"""Readers and writers for raw rating, catalog, prepared rating and recommendation CSV files.

Columns are resolved by header name and read with declared types. Quoting follows RFC 4180, so
quotes, commas, backslashes, line breaks and surrounding whitespace survive a round trip. Data is
never silently truncated or nulled: a record with too many cells or an unparseable number raises an
error, except in raw ratings and imports, where it is quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from shelfwise.functions.parsing import is_present, parse_whole_number
from shelfwise.operators.cleaning import RAGGED_LINE
from shelfwise.operators.ranking import compute_run_offsets
from shelfwise.sources import files
from shelfwise.sources.csv_splitting import cell_count, ensure_splittable
from shelfwise.sources.scratch import materialize


class Field(NamedTuple):
    """Mapping from a CSV header to a DataFrame column name and type."""

    header: str
    name: str
    type: str = "string"
    required: bool = True


RAW_RATINGS = (
    Field("User-ID", "user_id"),
    Field("ISBN", "isbn"),
    Field("Book-Rating", "rating"),
    Field("src_order", "src_order", "long", required=False),
    Field("received_on", "received_on", "date", required=False),
)
CATALOG = (
    Field("ISBN", "isbn"),
    Field("Book-Title", "title"),
    Field("Book-Author", "author", required=False),
    Field("Year-Of-Publication", "pub_year", required=False),
    Field("Publisher", "publisher", required=False),
    Field("Image-URL", "image_url", required=False),
)
RATINGS = (
    Field("userId", "user_id", "long"),
    Field("bookId", "book_id", "long"),
    Field("rating", "rating", "float"),
    Field("title", "title"),
)
RECOMMENDATIONS = (
    Field("user_id", "user_id", "long"),
    Field("book_id", "book_id", "long"),
    Field("score", "score", "float"),
    Field("title", "title"),
    Field("pos", "pos", "integer", required=False),
)

# Sentinel for an empty cell during parsing, so that a quoted "" stays an empty string instead of
# becoming null. These are Unicode noncharacters, which do not occur in real text.
_EMPTY_CELL = "\uffff\ufffe"

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT,
    # Validate every file's header, so a file with a different column order is never misread.
    "enforceSchema": False,
    "nullValue": _EMPTY_CELL,
    # Spark only checks the cell count when all columns are parsed.
    "columnPruning": False,
    "columnNameOfCorruptRecord": RAGGED_LINE,
}
# Keep files small enough to be read in parallel without splitting them first.
_ROWS_PER_FILE = 2_000_000


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog as strings: ``isbn``, ``title`` and any optional columns in the file."""
    return _parse_strict(_scan(spark, [path], CATALOG, "The catalog"), CATALOG)


def read_raw_ratings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read raw ``user_id``, ``isbn`` and ``rating`` as strings, with each record's ``src_order``.

    If there is no ``src_order`` column, records are numbered from 1 across all files in filename
    order. ``multiline`` allows line breaks inside values, at the cost of an extra pass over large
    files. A record with too many cells gets null values and keeps its text in ``ragged_line``.
    """
    csv_df = _scan(spark, [path], RAW_RATINGS, "The ratings file", multiline=multiline)
    return _select_raw_ratings(
        csv_df if "src_order" in csv_df.columns else _add_line_numbers(csv_df)
    )


def read_raw_cells(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool = False,
    job_bytes: int = 0,
) -> DataFrame:
    """Like :func:`read_raw_ratings` without the order and date columns, for files sharing a header.

    Args:
        job_bytes: Total input size of the job, if ``paths`` is only a subset of its input.
    """
    label = "The ratings file"
    csv_df = _scan(
        spark, paths, RAW_RATINGS, label, multiline=multiline, job_bytes=job_bytes
    )
    return _select_cells(csv_df, RAW_RATINGS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared ratings: ``user_id``, ``book_id``, ``rating`` and ``title``."""
    return _parse_strict(
        _scan(spark, [path], RATINGS, "The prepared ratings file", "prepare"), RATINGS
    )


def read_rating_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared ratings as strings. Records with too many cells only have ``ragged_line``."""
    return _select_cells(_scan(spark, [path], RATINGS, "The ratings file"), RATINGS)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read exported recommendations: ``user_id``, ``book_id``, ``score`` and ``title``."""
    csv_df = _scan(spark, [path], RECOMMENDATIONS, "The recommendations file", "train")
    return _parse_strict(csv_df, RECOMMENDATIONS).drop("pos")


def stream_raw_ratings(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Stream raw rating files from a landing folder.

    All files must match the header of those present at startup, or have the three required columns
    if the folder is empty. When absent, ``src_order`` defaults to null and ``received_on`` to the
    file's modification date.
    """
    headers = [field.header for field in RAW_RATINGS if field.required]
    if sizes := files.file_sizes(spark, folder):
        headers = _read_headers(
            spark, [folder], RAW_RATINGS, "The ratings file", multiline
        )
    unsplit_bytes = max(sizes, default=0) if multiline else 0
    reader = files.stream_reader(spark, _build_schema(headers), unsplit_bytes).options(
        **_READ_OPTIONS
    )
    csv_df = _mark_ragged(reader.csv(folder, multiLine=multiline))
    defaults = {
        "src_order": lit(None),
        "received_on": col("_metadata.file_modification_time"),
    }
    missing = {
        name: value.cast("string")
        for name, value in defaults.items()
        if name not in headers
    }
    return _select_raw_ratings(csv_df.withColumns(missing))


def land_raw_ratings(raw: DataFrame, path: str, by_date: bool = False) -> str:
    """Append a stream's new raw records to a landing folder under ``path`` and return that folder.

    ``by_date`` writes only the three required columns, partitioned by ``received_on``.
    """
    csv_df = _with_headers(raw.drop("src_order") if by_date else raw, RAW_RATINGS)
    writer = csv_df.writeStream.options(
        **_WRITE_OPTIONS, checkpointLocation=f"{path}/checkpoint"
    )
    writer = writer.partitionBy("received_on") if by_date else writer
    writer.trigger(availableNow=True).start(f"{path}/files", "csv").awaitTermination()
    return f"{path}/files"


def write_catalog(books: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with catalog files and read them back."""
    return _write_and_read_back(books, path, CATALOG)


def write_raw_ratings(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with raw rating files and read them back."""
    return _write_and_read_back(raw, path, RAW_RATINGS)


def write_ratings(ratings: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with prepared rating files and read them back."""
    return _write_and_read_back(ratings, path, RATINGS)


def write_recommendations(
    recs: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite a folder with recommendation files and read them back.

    ``single_file`` is for consumers that cannot read a folder. The rows are still computed in
    parallel, but one task writes them all.
    """
    if single_file:
        return _write_and_read_back(
            recs.repartition(1), path, RECOMMENDATIONS, rows_per_file=0
        )
    return _write_and_read_back(recs, path, RECOMMENDATIONS)


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[Field],
    label: str,
    upstream_job: str | None = None,
    multiline: bool = True,
    job_bytes: int = 0,
) -> DataFrame:
    """Validate the path and required columns, then read the files as strings named by header."""
    if not files.glob_paths(spark, paths[0]):
        hint = f" Run the '{upstream_job}' job first." if upstream_job else ""
        raise FileNotFoundError(f"{label} was not found at {paths[0]}.{hint}")
    headers = _read_headers(spark, paths, fields, label, multiline)
    reader = spark.read.schema(_build_schema(headers)).options(**_READ_OPTIONS)
    input_paths = (
        ensure_splittable(spark, paths, job_bytes) if multiline else list(paths)
    )
    return _mark_ragged(reader.csv(input_paths, multiLine=multiline))


def _read_headers(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[Field],
    label: str,
    multiline: bool,
) -> list[str]:
    headers = spark.read.options(**_DIALECT).csv(paths[0], multiLine=multiline).columns
    missing = [
        field.header
        for field in fields
        if field.required and field.header not in headers
    ]
    if missing:
        raise ValueError(
            f"{label} at {paths[0]} lacks required columns: {', '.join(missing)}"
        )
    return headers


def _build_schema(headers: Sequence[str]) -> StructType:
    schema = StructType()
    for index, header in enumerate(headers):
        schema.add(_EMPTY_CELL if header == f"_c{index}" else header, "string")
    return schema.add(RAGGED_LINE, "string")


def _mark_ragged(csv_df: DataFrame) -> DataFrame:
    """Flag only records with too many cells.

    Spark also marks records with too few cells as corrupt, but those just have missing values.
    """
    raw_record = col(RAGGED_LINE)
    return csv_df.withColumn(
        RAGGED_LINE, when(cell_count(raw_record) >= len(csv_df.columns), raw_record)
    )


def _cast_field(field: Field) -> Column:
    """Cast a column to its declared type, raising on values that are present but unparseable."""
    text = col(field.header)
    if field.type == "string":
        return text.alias(field.name)
    value = parse_whole_number(text) if field.type in ("long", "integer") else text
    error = raise_error(
        concat(lit(f"Cannot read a {field.header} from the cell: "), text)
    )
    return coalesce(value.try_cast(field.type), when(is_present(text), error)).alias(
        field.name
    )


def _parse_strict(csv_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    key = fields[0].header
    raw_record = col(RAGGED_LINE)
    message = format_string(
        f"The record with {key} %s has too many cells: %s", col(key), raw_record
    )
    valid_df = csv_df.filter(assert_true(raw_record.isNull(), message).isNull())
    return valid_df.select(
        *(_cast_field(field) for field in fields if field.header in csv_df.columns)
    )


def _select_cells(
    csv_df: DataFrame, fields: Sequence[Field], *extra_cols: Column
) -> DataFrame:
    is_well_formed = col(RAGGED_LINE).isNull()
    required_fields = [field for field in fields if field.required]
    cells = [
        when(is_well_formed, col(field.header)).alias(field.name)
        for field in required_fields
    ]
    return csv_df.select(*cells, *extra_cols, RAGGED_LINE)


def _select_raw_ratings(csv_df: DataFrame) -> DataFrame:
    optional_fields = [
        field
        for field in RAW_RATINGS
        if not field.required and field.header in csv_df.columns
    ]
    return _select_cells(csv_df, RAW_RATINGS, *map(_cast_field, optional_fields))


def _with_headers(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    output_fields = [
        field for field in fields if field.required or field.name in df.columns
    ]
    return df.select(*(col(field.name).alias(field.header) for field in output_fields))


def _write_and_read_back(
    df: DataFrame,
    path: str,
    fields: Sequence[Field],
    rows_per_file: int = _ROWS_PER_FILE,
) -> DataFrame:
    files.require_safe_overwrite(path, df)
    csv_df = _with_headers(df, fields)
    csv_df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, "overwrite"
    )
    reader = df.sparkSession.read.schema(csv_df.schema).options(
        **_READ_OPTIONS, mode="FAILFAST"
    )
    header_to_name = {field.header: field.name for field in fields}
    return reader.csv(path, multiLine=True).withColumnsRenamed(header_to_name)


def _add_line_numbers(csv_df: DataFrame) -> DataFrame:
    """Add ``src_order`` to a file scan.

    Each file split is read sequentially by one task, so a line's number is its position in
    the split plus the number of lines in all preceding splits.
    """
    split_cols = ["split_file", "split_start"]
    scanned_df = materialize(
        csv_df.withColumns(
            {
                "split_file": col("_metadata.file_path"),
                "split_start": col("_metadata.file_block_start"),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    offsets_df = materialize(compute_run_offsets(scanned_df, by=[], run=split_cols))
    return scanned_df.join(offsets_df, split_cols).withColumn(
        "src_order", col("serial") + col("shift")
    )
