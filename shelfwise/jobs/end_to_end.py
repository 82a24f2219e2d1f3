"""Resumable end-to-end job that builds the serving tables from raw CSV files."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from shelfwise.jobs.export import export_recommendations
from shelfwise.jobs.prepare import prepare
from shelfwise.jobs.serve import ServingTables
from shelfwise.jobs.train import Experiment
from shelfwise.operators.activity import MIN_RATINGS
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.serving import recommendation_order
from shelfwise.sources import csv_files, files
from shelfwise.sources.model_store import load_model
from shelfwise.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    catalog_path: str,
    ratings_path: str,
    output_path: str,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
    experiment: Experiment = Experiment(),
    multiline: bool = False,
) -> ServingTables:
    """Prepare, split, train, export, evaluate and build serving tables, resuming if interrupted.

    Each stage writes to a subdirectory named after it and reads only persisted output. A stage is
    skipped if it completed with the same settings and nothing upstream has run or changed since.
    """
    files.require_disjoint_paths(spark, output_path, [catalog_path, ratings_path])
    runner = _StageRunner(spark, output_path)
    input_fingerprints = [
        files.fingerprint_paths(spark, path) for path in (catalog_path, ratings_path)
    ]

    def write_prepared(path: str) -> None:
        prepare(spark, catalog_path, ratings_path, path, min_user, min_item, multiline)

    def write_split(path: str) -> None:
        files.write_table(
            experiment.divide(csv_files.read_ratings(spark, prepared_path)), path
        )

    def write_export(path: str) -> None:
        export_recommendations(model, split, path, experiment.k)

    def write_metrics(path: str) -> None:
        recs = csv_files.read_recommendations(spark, export_path)
        top_recs = top_per_group(
            recs, ["user_id"], recommendation_order(), experiment.k
        )
        files.write_table(experiment.measure(model, split, top_recs), path)

    prepared_path = runner.run(
        "prepared", write_prepared, [input_fingerprints, min_user, min_item, multiline]
    )
    split = spark.read.parquet(runner.run("split", write_split, asdict(experiment)))
    model = load_model(spark, runner.run("model", partial(experiment.fit, split)))
    export_path = runner.run("recommendations", write_export)
    runner.run("metrics", write_metrics)
    serving_path = runner.run(
        "serving", partial(ServingTables.build, spark, prepared_path, export_path)
    )
    return ServingTables.open(spark, serving_path)


class _StageRunner:
    """Runs stages in sequence, tracking them with marker files in the ``progress`` directory.

    A stage writes an empty marker before modifying its output. On completion it writes a second
    marker with its settings, its output fingerprint and the previous stage's run id. Only the
    latest marker is used, and it is valid only while those values are unchanged.
    """

    def __init__(self, spark: SparkSession, output_path: str) -> None:
        self._spark = spark
        self._output_path = output_path
        self._previous_run: str | None = None

    def run(
        self, name: str, write: Callable[[str], object], settings: object = None
    ) -> str:
        """Call ``write`` unless the stage is up to date, and return the stage's output path."""
        stage_path = f"{self._output_path}/{name}"

        def compute_fingerprint() -> str:
            return json.dumps(
                [
                    self._previous_run,
                    settings,
                    files.fingerprint_paths(self._spark, stage_path),
                ]
            )

        marker = self._latest_marker(name)
        if marker and marker["facts"] == compute_fingerprint():
            log.info("Stage %s is already finished", name)
        else:
            log.info("Running stage %s", name)
            self._add_marker(name, {})
            with scratch_scope(self._spark):
                write(stage_path)
            marker = {"run": uuid.uuid4().hex, "facts": compute_fingerprint()}
            self._add_marker(name, marker)
        self._previous_run = marker["run"]
        return stage_path

    def _latest_marker(self, name: str) -> dict | None:
        marker_paths = self._markers(name)
        return (
            files.read_json_metadata(self._spark, marker_paths[-1])
            if marker_paths
            else None
        )

    def _add_marker(self, name: str, marker: dict) -> None:
        path = (
            f"{self._output_path}/progress/{name}-{len(self._markers(name)):06d}.json"
        )
        files.write_note(self._spark, path, marker)

    def _markers(self, name: str) -> list[str]:
        return files.glob_paths(
            self._spark, f"{self._output_path}/progress/{name}-*.json"
        )
