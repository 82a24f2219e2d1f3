"""Vocabulary file access. Files are read once and sent to executors, which need no local copy."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shelfwise.sources.files import locate


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, defaulting to the local TOKENIZER_DIR."""
    if directory:
        return f"{directory}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from any file system that Spark supports."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is no vocabulary file at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
