"""Job that builds the prepared ratings file from the raw catalog and ratings files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfwise.operators.activity import MIN_RATINGS
from shelfwise.operators.preparation import prepare_ratings
from shelfwise.sources import csv_files, files
from shelfwise.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


class PreparedRatings(NamedTuple):
    """The prepared ratings, read back from the output, and their row count."""

    ratings: DataFrame
    rows: int


def prepare(
    spark: SparkSession,
    catalog_path: str,
    ratings_path: str,
    output_path: str,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
    multiline: bool = False,
) -> PreparedRatings:
    """Clean and filter raw ratings, add book ids and titles, and overwrite the prepared file.

    Nothing is written if a required column is missing or if no rating passes the filters.
    """
    files.require_disjoint_paths(spark, output_path, [catalog_path, ratings_path])
    books = csv_files.read_catalog(spark, catalog_path)
    with scratch_scope(spark):
        raw_ratings = csv_files.read_raw_ratings(spark, ratings_path, multiline)
        ratings = prepare_ratings(books, raw_ratings, min_user, min_item)
        observation = Observation()
        observed = ratings.observe(observation, count("*").alias("rows"))
        prepared = PreparedRatings(
            csv_files.write_ratings(observed, output_path), observation.get["rows"]
        )
    log.info("Wrote %d prepared ratings to %s", prepared.rows, output_path)
    return prepared
