"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Small Parquet pages for sorted tables, where a lookup reads one page per key.
SMALL_PAGES = {"parquet.page.row.count.limit": 2_000}

_BATCH_BYTES_PER_CORE = 32 << 20
# Matches names that do not start with "part-", "_" or ".".
_NOT_PART_OR_HIDDEN = "{[!_.p],p[!a],pa[!r],par[!t],part[!-]}*"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of existing paths that match a path or glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def fingerprint_paths(spark: SparkSession, pattern: str) -> list[list]:
    """Return each match's path, file count, size and modification time, for change detection."""
    fingerprints = []
    for path in glob_paths(spark, pattern):
        file_system, hadoop_path = locate(spark, path)
        summary = file_system.getContentSummary(hadoop_path)
        modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
        fingerprints.append(
            [path, summary.getFileCount(), summary.getLength(), modified_at]
        )
    return fingerprints


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each matching file, or non-hidden file in a matching folder."""
    file_system, hadoop_path = locate(spark, pattern)
    sizes = []
    for status in file_system.globStatus(hadoop_path) or ():
        child_pattern = status.getPath().suffix("/[!_.]*")
        entries = (
            file_system.globStatus(child_pattern) if status.isDirectory() else [status]
        )
        sizes += [entry.getLen() for entry in entries]
    return sizes


def first_line(spark: SparkSession, path: str) -> bytes:
    """Return the first line of a file as bytes, reading at most 64 KiB."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(1 << 16)).partition(b"\n")[0]
    finally:
        stream.close()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use on uniquely named folders created by this run."""
    file_system, hadoop_path = locate(spark, folder)
    file_system.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically write a small JSON metadata file."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(
            f"Could not write {path}; is another job writing to the same place?"
        )


def read_json_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def require_disjoint_paths(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ValueError if overwriting the output path would delete one of the inputs."""
    output_prefix = f"{locate(spark, output)[1].toString().rstrip('/')}/"
    for path in inputs:
        if f"{locate(spark, path)[1].toString()}/".startswith(output_prefix):
            raise ValueError(f"The output {output} would overwrite the input {path}")


def require_safe_overwrite(output: str, rows: DataFrame) -> None:
    """Raise ValueError if ``output`` contains inputs of ``rows`` or files not written by Spark."""
    spark = rows.sparkSession
    file_system, hadoop_path = locate(spark, output)
    if not file_system.exists(hadoop_path):
        return
    require_disjoint_paths(
        spark, output, {unquote(uri.rpartition("/")[0]) for uri in rows.inputFiles()}
    )
    for entry in glob_paths(spark, f"{output}/{_NOT_PART_OR_HIDDEN}"):
        if "=" not in entry.rpartition("/")[2]:
            raise ValueError(
                f"The output {output} would overwrite {entry}, which no job wrote"
            )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: int
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    require_safe_overwrite(path, rows)
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_lookup_table(rows: DataFrame, path: str, *key: str) -> DataFrame:
    """Overwrite a table, range-partitioned and sorted by a unique key to enable data skipping."""
    return write_table(
        rows.repartitionByRange(*key).sortWithinPartitions(*key), path, **SMALL_PAGES
    )


def stream_reader(
    spark: SparkSession, schema: StructType | str, unsplit_bytes: int = 0
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches sized to the cluster.

    Args:
        unsplit_bytes: Size of a non-splittable input file. Each micro-batch can hold at least one
            such file per core.
    """
    bytes_per_core = max(_BATCH_BYTES_PER_CORE, unsplit_bytes)
    batch_bytes = bytes_per_core * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)
