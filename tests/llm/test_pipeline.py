"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from shelfwise.sources.scratch import materialize
from tests.support import rows

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or results[name].dtypes == docs.dtypes
        docs = results[name]
    return results


def test_each_stage_transforms_its_input(spark, folders):
    data_dir = folders["small"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = run_stages(spark, docs, data_dir)
    filtered, exact_deduped, near_deduped, redacted, pieces = results.values()
    assert (
        docs.count()
        > filtered.count()
        > exact_deduped.count()
        > near_deduped.count()
        == redacted.count()
    )

    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts_before = dict(rows(labels.groupBy("toxic").count()))
    counts_after = dict(rows(labels.join(filtered, "doc_id").groupBy("toxic").count()))
    assert (
        counts_after[0] >= 0.98 * counts_before[0]
        and counts_after.get(1, 0) <= 0.15 * counts_before[1]
    )
    assert exact_deduped.select("text").distinct().count() == exact_deduped.count()
    assert not near_deduped.filter("text LIKE '%@%'").isEmpty()
    assert redacted.filter("text LIKE '%@%' OR n_chars != length(text)").isEmpty()
    assert rows(pieces.select("doc_id").distinct()) == rows(redacted, "doc_id")

    content_cols = "doc_id", "start", "length", "ids_crc32"
    assert rows(corpus_pipeline.run(spark, data_dir), *content_cols) == rows(
        pieces, *content_cols
    )


def test_edge_case_rows_and_empty_input(spark, folders, odd, empty):
    pieces = run_stages(spark, odd, folders["tiny"])["packing"]
    assert rows(pieces.select("doc_id").distinct()) == [
        (None,),
        (-(2**62),),
        (3,),
        (4,),
        (5,),
    ]
    assert run_stages(spark, empty, folders["tiny"])["packing"].isEmpty()
