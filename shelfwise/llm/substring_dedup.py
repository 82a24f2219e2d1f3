"""Find and remove passages that exactly or nearly duplicate text in a document with a smaller id.

Compact windows group a text's sliding windows into a few runs with one signature each. Each run is
initially paired only with the first occurrence of its signature, so even a passage in a third of
all documents costs one comparison per copy. Pairs whose intervals overlap in both documents are
merged into regions, which are verified by comparing their words.

The first occurrence can be a false positive that masks the real source. So when a run is not fully
verified, all runs with its signature are compared by hashes of whole windows, which guarantees
that no exact duplicate is missed. Runs that are still not fully covered are then compared with all
other earlier occurrences in tiles of bounded size, unless a shingle count filter proves that none
of them can extend the removed spans. A near duplicate therefore only has to share a signature with
its source, which is more likely the longer it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from shelfwise.llm.documents import select_document_texts, filter_by_doc_ids
from shelfwise.llm.expressions import (
    merge_overlapping_spans,
    preceding_max_stop,
    assign_run_ids,
    replace_spans,
)
from shelfwise.llm.kernels.compact_windows import (
    FOLLOWS,
    LEADS,
    RunFinder,
    min_token_overlap,
    runs_in_context,
    signature_runs,
    stretch_hashes,
    find_tile_passages,
    verify_excerpts,
    with_roles,
)
from shelfwise.operators.joins import (
    explode_salts,
    materialize_for_join,
    hash_salt,
    salt_count,
    skew_safe_join,
    filter_by_keys,
)
from shelfwise.sources.scratch import IterationScratch, materialize

_RUNS_SCHEMA = "signature bigint, doc_id bigint, start int, length int"
_SPAN_COLUMNS = ("doc_id", "start", "stop")
_SOURCE_COLUMNS = ("source_id", "source_start", "source_stop")
_VERIFIED_PASSAGES_TYPE = "array<struct<start:int,stop:int,source_start:int,source_stop:int,similarity:double>>"
_EXCERPTS_SCHEMA = (
    "signature bigint, seeks boolean, doc_id bigint, start int, text string"
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, stop int, "
    "source_id bigint, source_start int, source_stop int, similarity double"
)


@dataclass(frozen=True)
class PassageSettings:
    """A duplicate passage needs at least ``min_words`` words and ``threshold`` shingle similarity.

    Two windows become candidates if all ``band_size`` MinHash values of any band match. A tile
    compares about ``tile_runs`` runs with as many others; its size does not affect what is removed.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    band_size: int = 2
    tile_runs: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError(
                "A shingle must have at least one word, and no more than a passage"
            )


def find_duplicate_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the UTF-8 byte offsets and ``similarity`` of each duplicate passage and its source.

    The location columns are ``doc_id``, ``start``, ``stop``, ``source_id``, ``source_start`` and
    ``source_stop``. Passages with different sources may overlap. Words are split on ASCII
    whitespace and compared in lowercase. Null and short texts yield no passages, and repetition
    within a document is ignored. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return _find_duplicate_passages(select_document_texts(docs), settings)


def remove_duplicate_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the :func:`find_duplicate_passages` matches from ``text``, keeping their sources.

    ``removed`` lists the ``start`` and ``stop`` of each removed span, and ``removed_bytes`` is their
    total length. ``shares_passage`` is also true for source documents. Null text becomes empty.
    """
    texts = select_document_texts(docs)
    passages = materialize(_find_duplicate_passages(texts, settings))
    spans = passages.select("doc_id", "start", "stop", lit("").alias("filler"))
    matched_ids = _explode_pair_doc_ids(passages).distinct()
    edits = matched_ids.join(merge_overlapping_spans(spans, "doc_id"), "doc_id", "left")
    removed_spans = coalesce("cuts", array())
    edits = materialize_for_join(
        edits.withColumn("shares", lit(True)), weight=size(removed_spans) + 1
    )
    removed_bytes = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return texts.join(edits, "doc_id", "left").select(
        "doc_id",
        col("shares").isNotNull().alias("shares_passage"),
        transform(removed_spans, lambda span: span.dropFields("filler")).alias(
            "removed"
        ),
        removed_bytes.cast("bigint").alias("removed_bytes"),
        replace_spans(col("text"), col("cuts")).alias("text"),
    )


def _find_duplicate_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    find_runs = partial(
        signature_runs,
        min_words=settings.min_words,
        shingle_words=settings.shingle_words,
        bands=settings.bands,
        band_size=settings.band_size,
    )
    runs = _find_runs_with_sources(texts, find_runs, f"{_RUNS_SCHEMA}, band int")
    # Each band covers every window, so one band's runs are enough to find the unverified spans.
    first_band = when(col("band") == 0, struct("signature", "start", "stop"))
    regions = materialize(
        _merge_runs_into_regions(runs, collect_list(first_band).alias("runs"))
    )
    candidate_texts = filter_by_doc_ids(texts, _explode_pair_doc_ids(regions))
    candidate_texts = materialize(
        candidate_texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    )
    verified = materialize(_verify_regions(regions, candidate_texts, settings))
    near_matches = verified.select("doc_id", "source_id", inline("passages"))

    unconfirmed = materialize_for_join(
        verified.select(explode("unconfirmed").alias("signature")).distinct()
    )
    to_recheck = runs.filter("band = 0").join(unconfirmed, "signature", "left_semi")
    to_recheck = (
        to_recheck.select(*_SPAN_COLUMNS)
        .union(to_recheck.select(*_SOURCE_COLUMNS))
        .distinct()
    )
    excerpts = to_recheck.join(candidate_texts, "doc_id").select(
        "doc_id", "start", _extract_excerpt("", "text")
    )
    find_runs = partial(stretch_hashes, min_words=settings.min_words)
    exact_matches = _merge_runs_into_regions(
        _find_runs_with_sources(excerpts, find_runs, _RUNS_SCHEMA)
    )
    passages = materialize(
        exact_matches.withColumn("similarity", lit(1.0)).unionByName(near_matches)
    )
    return _drop_nested_passages(
        passages.unionByName(
            _find_additional_passages(runs, passages, candidate_texts, settings)
        )
    )


def _find_additional_passages(
    runs: DataFrame,
    known_passages: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Find passages beyond ``known_passages`` by using a signature's later occurrences as sources."""
    covered_spans = materialize(
        _merge_document_spans(known_passages)
        .select("doc_id", inline("cuts"))
        .select(*_SPAN_COLUMNS)
    )
    later_runs = runs.filter("doc_id != source_id OR start != source_start").select(
        "signature", *_SPAN_COLUMNS
    )
    uncovered_runs = materialize(_drop_covered_spans(later_runs, covered_spans))
    source_runs = materialize(_find_earlier_source_runs(later_runs, uncovered_runs))
    if source_runs.isEmpty():
        return known_passages.limit(0)
    uncovered_runs = filter_by_keys(uncovered_runs, source_runs, "signature")
    candidates = _drop_covered_spans(
        _find_candidate_spans(uncovered_runs.unionByName(source_runs), texts, settings),
        covered_spans,
    )
    query_runs = materialize(
        _with_nested_flag(uncovered_runs, candidates, inside=False).filter("nested")
    )
    if query_runs.isEmpty():
        return known_passages.limit(0)
    matches = _verify_runs_in_tiles(
        query_runs, _find_earlier_source_runs(source_runs, query_runs), texts, settings
    )
    earliest_source = F.min(struct(*_SOURCE_COLUMNS, "similarity")).alias("source")
    return _drop_covered_spans(
        matches.groupBy(*_SPAN_COLUMNS)
        .agg(earliest_source)
        .select(*_SPAN_COLUMNS, "source.*"),
        covered_spans,
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    return merge_overlapping_spans(
        spans.select(*_SPAN_COLUMNS, lit("").alias("filler")), "doc_id"
    )


def _with_nested_flag(
    spans: DataFrame, other_spans: DataFrame, inside: bool
) -> DataFrame:
    """Flag as ``nested`` the spans within one of ``other_spans``, or containing one if not ``inside``."""
    sign = 1 if inside else -1
    is_other = col("is_other").isNotNull()
    other_spans = other_spans.select(*_SPAN_COLUMNS, lit(True).alias("is_other"))
    window = Window.partitionBy("doc_id").orderBy(sign * col("start"), ~is_other)
    stop = sign * col("stop")
    is_nested = coalesce(
        preceding_max_stop(when(is_other, stop), window) >= stop, lit(False)
    )
    all_spans = spans.unionByName(other_spans, allowMissingColumns=True)
    return all_spans.withColumn("nested", is_nested).filter(~is_other).drop("is_other")


def _drop_covered_spans(spans: DataFrame, covering_spans: DataFrame) -> DataFrame:
    return (
        _with_nested_flag(spans, covering_spans, inside=True)
        .filter("NOT nested")
        .drop("nested")
    )


def _find_earlier_source_runs(runs: DataFrame, query_runs: DataFrame) -> DataFrame:
    """Return the runs that share a signature with one of ``query_runs`` from a later document."""
    last_ids = materialize_for_join(
        query_runs.groupBy("signature").agg(F.max("doc_id").alias("last_id"))
    )
    return runs.join(last_ids, "signature").filter("doc_id < last_id").drop("last_id")


def _find_candidate_spans(
    runs: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find spans that would match if all earlier documents' runs were treated as a single source.

    Any match against an individual run is a union of such spans.
    """
    window_shingles = settings.min_words - settings.shingle_words + 1
    spans = (
        _merge_document_spans(runs)
        .join(texts, "doc_id")
        .select("doc_id", "bytes", inline("cuts"))
    )
    excerpts = spans.select("doc_id", "start", _extract_excerpt("", "text"))
    hash_shingles = partial(
        stretch_hashes, min_words=settings.shingle_words, numbered=True
    )
    shared_shingles = _find_runs_with_sources(
        excerpts, hash_shingles, f"{_RUNS_SCHEMA}, place int"
    ).filter("doc_id != source_id")
    window = Window.partitionBy("doc_id").orderBy("start")
    lead_offset = min_token_overlap(window_shingles, settings.threshold) - 1
    lead_columns = {
        f"last_{name}": lead(name, lead_offset).over(window)
        for name in ("place", "stop")
    }
    dense_spans = shared_shingles.withColumns(lead_columns).filter(
        col("last_place") - col("place") < window_shingles
    )
    return dense_spans.select("doc_id", "start", col("last_stop").alias("stop"))


def _verify_runs_in_tiles(
    query_runs: DataFrame,
    source_runs: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Verify each query run against the source runs with its signature, deduplicated by text."""
    queries, sources = (
        side.select(
            "doc_id", struct("signature", lit(is_query).alias("seeks"), "start", "stop")
        )
        for side, is_query in ((query_runs, True), (source_runs, False))
    )
    runs_by_doc = queries.union(sources).toDF("doc_id", "run").groupBy("doc_id")
    excerpts = materialize(
        runs_by_doc.agg(collect_list("run").alias("runs"))
        .join(texts, "doc_id")
        .select("doc_id", "runs", col("bytes").cast("string").alias("text"))
        .mapInArrow(
            partial(runs_in_context, margin=settings.min_words), _EXCERPTS_SCHEMA
        )
        .withColumn("origin", struct("doc_id", "start"))
        .groupBy("signature", "seeks", "text", when(col("seeks"), col("origin")))
        .agg(F.min("origin").alias("first"))
        .select("signature", "seeks", "first.*", "text")
    )
    is_query = col("seeks")
    grid_sizes = excerpts.groupBy("signature").agg(
        salt_count(count_if(is_query), settings.tile_runs).alias("rows"),
        salt_count(count_if(~is_query), settings.tile_runs).alias("columns"),
    )
    salt = hash_salt(
        when(is_query, col("rows")).otherwise(col("columns")), "doc_id", "start"
    )
    other_salts = explode_salts(when(is_query, col("columns")).otherwise(col("rows")))
    replicated = excerpts.join(
        materialize_for_join(grid_sizes), "signature"
    ).withColumn("other", other_salts)
    row, column = (
        when(side, salt).otherwise(col("other")) for side in (is_query, ~is_query)
    )
    tile_id = row.cast("bigint") * col("columns") + column
    tiles = replicated.select(*excerpts.columns, tile_id.alias("tile"))
    # Most tiles have two or three excerpts, so batch them into UDF calls of about a full tile's size.
    batch_id = hash_salt(
        1 + replicated.count() // (2 * settings.tile_runs), "signature", "tile"
    )
    options = settings.min_words, settings.shingle_words, settings.threshold
    batches = tiles.withColumn("call", batch_id).groupBy("call")
    return batches.applyInArrow(
        lambda batch: find_tile_passages(batch, *options), _PASSAGES_SCHEMA
    )


def _explode_pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("doc_id", "source_id")).alias("doc_id"))


def _find_runs_with_sources(
    texts: DataFrame, find_runs: RunFinder, schema: str
) -> DataFrame:
    """Pair runs with the first occurrence of their signature and materialize the result.

    The result includes every later occurrence and may also include first occurrences. Only one run
    per batch and signature is shuffled to select the first, so a hot signature does not overload a
    task. The remaining runs get their source through a skew-safe join.
    """
    scratch = IterationScratch(texts.sparkSession)
    window = Window.partitionBy("signature").orderBy("doc_id", "start")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = col("start") + col("length")
    with scratch.next():
        find_runs_with_roles = partial(with_roles, find_runs=find_runs)
        runs = materialize(
            texts.mapInArrow(find_runs_with_roles, f"{schema}, role tinyint")
        )
        runs = runs.withColumn("stop", stop).drop("length")
        source_columns = {
            source_col: first(span_col).over(window)
            for source_col, span_col in zip(_SOURCE_COLUMNS, _SPAN_COLUMNS)
        }
        representatives = runs.filter(col("role") != FOLLOWS).withColumns(
            source_columns
        )
        is_duplicate = col("doc_id") != col("source_id")
        representatives = materialize(
            representatives.filter(is_duplicate | (col("role") == LEADS))
        )
    with scratch.next():
        sources = (
            representatives.filter(col("role") == LEADS)
            .select("signature", *_SOURCE_COLUMNS)
            .distinct()
        )
        followers = skew_safe_join(
            runs.filter(col("role") == FOLLOWS), sources, "signature"
        )
        return materialize(representatives.unionByName(followers).drop("role"))


def _merge_runs_into_regions(runs: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge runs that overlap in both their own document and their source document."""
    pairs = runs.filter("doc_id != source_id")
    window = Window.partitionBy("doc_id", "source_id").orderBy("start", "signature")
    overlaps = (
        (col("start") < preceding_max_stop("stop", window))
        & (col("source_start") < lag("source_stop").over(window))
        & (col("source_stop") > lag("source_start").over(window))
    )
    return (
        pairs.withColumn("overlaps", overlaps)
        .withColumn("region", assign_run_ids(col("overlaps"), window))
        .groupBy("doc_id", "source_id", "region")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source_start").alias("source_start"),
            F.max("source_stop").alias("source_stop"),
            *aggregates,
        )
        .drop("region")
    )


def _extract_excerpt(prefix: str, name: str) -> Column:
    start = col(f"{prefix}start")
    stop = col(f"{prefix}stop")
    return substring("bytes", start + 1, stop - start).cast("string").alias(name)


def _verify_regions(
    regions: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each region's verified ``passages`` and the signatures of its ``unconfirmed`` runs."""
    options = settings.min_words, settings.shingle_words, settings.threshold

    @arrow_udf(_VERIFIED_PASSAGES_TYPE)
    def verify_udf(excerpts: pa.Array, sources: pa.Array) -> pa.Array:
        return verify_excerpts(excerpts, sources, *options)

    def to_document_offsets(passage: Column) -> Column:
        offsets = [
            (passage[f"{prefix}{bound}"] + col(f"{prefix}start")).alias(
                f"{prefix}{bound}"
            )
            for prefix in ("", "source_")
            for bound in ("start", "stop")
        ]
        return struct(*offsets, passage["similarity"].alias("similarity"))

    def is_unconfirmed(run: Column) -> Column:
        return ~exists(
            "passages",
            lambda span: (span["start"] <= run["start"])
            & (run["stop"] <= span["stop"]),
        )

    with_excerpts = regions.join(texts, "doc_id").select(
        *regions.columns, _extract_excerpt("", "excerpt")
    )
    # Keep the same column name so both joins reuse one shuffle of the texts.
    pairs = with_excerpts.join(
        texts.alias("other"), col("source_id") == col("other.doc_id")
    )
    pairs = pairs.drop(col("other.doc_id"))
    verified = pairs.withColumn(
        "found", verify_udf("excerpt", _extract_excerpt("source_", "source"))
    )
    unconfirmed = F.filter("runs", is_unconfirmed)["signature"]
    return verified.withColumn(
        "passages", transform("found", to_document_offsets)
    ).select("doc_id", "source_id", "passages", unconfirmed.alias("unconfirmed"))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage with the same source."""
    window = Window.partitionBy("doc_id", "source_id").orderBy(
        "start", desc("stop"), "similarity", "source_start", "source_stop"
    )
    with_max_stop = passages.withColumn(
        "reach", coalesce(preceding_max_stop("stop", window), lit(0))
    )
    return with_max_stop.filter("stop > reach").select(
        "doc_id",
        "start",
        "stop",
        "source_id",
        "source_start",
        "source_stop",
        "similarity",
    )
