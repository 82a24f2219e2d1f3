"""Input tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.model.factors import FactorModel
from shelfwise.session import apply_defaults, run_in_parallel
from shelfwise.sources import csv_files, schemas
from shelfwise.sources.files import glob_paths, total_size_bytes, stream_reader
from shelfwise.sources.scratch import scratch_path

_CSV_WRITERS = {
    "raw_ratings": csv_files.write_raw_ratings,
    "raw_books": csv_files.write_catalog,
    "book_ratings": csv_files.write_ratings,
    "exported_recs": csv_files.write_recommendations,
}
_SPLIT_BYTES = 8 << 20


class Tables:
    """Access to a data folder's tables as batch DataFrames, streams or CSV exports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self._path(name))

    def model(self) -> FactorModel:
        """Load the stored factor model."""
        return FactorModel(self["user_factors"], self["book_factors"])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = stream_reader(self.spark, schemas.TABLES[name])
        folder, _, table = self._path(name).rpartition("/")
        # Use a glob so the path can be either a single file or a folder.
        return reader.parquet(f"{folder}/{{{table}}}")

    def as_csv(self, *names: str) -> list[str]:
        """Export tables, row for row, in the CSV formats that the file-based jobs read."""

        def export_table(name: str) -> str:
            df = self[name]
            path = scratch_path(self.spark, name)
            # CSV is much slower than Parquet, so rebalance tables with few splits for parallelism.
            if total_size_bytes(self.spark, self._path(name)) < _SPLIT_BYTES:
                df = df.hint("rebalance", *df.columns[:2])
            _CSV_WRITERS[name](df, path)
            return path

        return run_in_parallel(self.spark, export_table, names)

    def _path(self, name: str) -> str:
        path = f"{self.folder}/{name}.parquet"
        if not glob_paths(self.spark, path):
            raise FileNotFoundError(f"The table {name} was not found at {path}")
        return path
