"""Check substring deduplication against a brute-force scan of all 50-word windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.kernels.compact_windows import find_compact_windows, signature_runs
from shelfwise.llm.substring_dedup import (
    PassageSettings,
    remove_duplicate_passages,
    find_duplicate_passages,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    documents,
    replace_words,
    generate_text,
    words,
)
from tests.support import rows


def assert_exact_duplicates_removed(texts, result_df):
    """Assert that all 50-word windows seen in an earlier text are removed, and return their count."""
    first_doc_ids, duplicate_count = {}, 0
    for (doc_id, removed_spans), text in zip(
        rows(result_df, "doc_id", "removed"), texts, strict=True
    ):
        tokens = list(re.finditer(rb"\S+", text.encode()))
        lowered = [token[0].decode().lower() for token in tokens]
        for i in range(len(tokens) - 49):
            if first_doc_ids.setdefault(tuple(lowered[i : i + 50]), doc_id) != doc_id:
                duplicate_count += 1
                start, stop = tokens[i].start(), tokens[i + 49].end()
                assert any(
                    span.start <= start and stop <= span.stop for span in removed_spans
                ), doc_id
    return duplicate_count


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 6))
def test_each_long_subsequence_is_in_one_window_centered_on_its_minimum(values, width):
    bounds = np.array([0]), np.array([len(values)])
    windows = find_compact_windows(np.array(values, np.uint64), *bounds, width).T
    for start in range(len(values)):
        for stop in range(start + width, len(values) + 1):
            [center] = [
                pos
                for left, pos, right in windows
                if left <= start <= pos < stop <= right
            ]
            assert values[center] == min(values[start:stop])


def test_removes_exact_and_near_duplicate_passages_but_keeps_short_ones(spark):
    passage = generate_text("passage", 200)
    short = generate_text("short", 49)
    texts = [
        f"é0 {passage} é1 {short} é2",
        f"ü3 {passage.upper()} ü4",
        f"x5 {replace_words(passage, 60, 130)} x6",
        f"x7 {short} x8",
        replace_words(passage, *range(5, 200, 10)),
        generate_text("itself", 60) * 3,
    ]
    docs = documents(spark, texts, 2)
    actual = rows(remove_duplicate_passages(docs), "doc_id", "shares_passage", "text")
    assert [text for *_, text in actual] == [texts[0], "ü3  ü4", "x5  x6", *texts[3:]]
    assert [shares_passage for _, shares_passage, _ in actual] == [True] * 3 + [
        False
    ] * 3
    exact_match, near_match = sorted(find_duplicate_passages(docs).collect())
    assert (
        texts[0].encode()[near_match.source_start : near_match.source_stop].decode()
        == passage
    )
    assert (exact_match.source_id, exact_match.similarity, near_match.similarity) == (
        0,
        1.0,
        186 / 206,
    )


def test_earlier_partial_match_does_not_mask_exact_duplicates(spark):
    texts = []
    for seed in range(15):
        passage = words(f"hidden {seed}", 50, 10**6)
        parts = [passage[:49], passage[1:], passage, passage]
        for i, part in enumerate(parts):
            padding = [f"pad{seed}x{i}x{pos}" for pos in range(3)]
            texts.append(" ".join([*padding, *part, *padding]))
    result_df = remove_duplicate_passages(documents(spark, texts, 2))
    assert assert_exact_duplicates_removed(texts, result_df) == 15


def find_near_duplicate_texts(texts):
    """Return IDs of texts with a window similar to one in an earlier text.

    Also return the subset whose matching windows share a signature.
    """
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    runs = pa.Table.from_batches(signature_runs([batch], 50, 5, 3, 2)).to_pandas()
    windows_by_endpoints = {}
    near_duplicate_ids = set()
    candidate_ids = set()
    for doc_id, text in enumerate(texts):
        tokens = list(re.finditer(rb"\S+", text.encode()))
        shingles = [
            tuple(token[0] for token in tokens[i : i + 5])
            for i in range(len(tokens) - 4)
        ]
        doc_runs = list(runs[runs.doc_id == doc_id].itertuples())
        for i in range(len(tokens) - 49):
            start, stop, window = (
                tokens[i].start(),
                tokens[i + 49].end(),
                set(shingles[i : i + 46]),
            )
            signatures = {
                r.signature
                for r in doc_runs
                if r.start <= start < stop <= r.start + r.length
            }
            bucket = windows_by_endpoints.setdefault(
                (shingles[i], shingles[i + 45]), []
            )
            for other_id, other_window, other_signatures in bucket:
                if (
                    other_id < doc_id
                    and len(window & other_window) / len(window | other_window) >= 0.8
                ):
                    near_duplicate_ids.add(doc_id)
                    if signatures & other_signatures:
                        candidate_ids.add(doc_id)
            bucket.append((doc_id, window, signatures))
    return near_duplicate_ids, candidate_ids


def edit_chains():
    passages = [generate_text(f"chain {seed}", 60) for seed in range(100)]
    return [
        replace_words(passage, *positions)
        for passage in passages
        for positions in ([], [20], [20, 40])
    ]


def shared_lines():
    texts = []
    for seed in range(40):
        line = generate_text(f"line {seed}", 40)
        suffixes = [[f"tail{seed}x{i}x{pos}" for pos in range(20)] for i in range(8)]
        texts += [" ".join([line, *suffix]) for suffix in suffixes]
        texts.append(replace_words(texts[-2], 30))
    return texts


@pytest.mark.parametrize("corpus", [edit_chains, shared_lines])
def test_earlier_weaker_match_does_not_mask_near_duplicates(spark, corpus):
    texts = corpus()
    near_duplicate_ids, candidate_ids = find_near_duplicate_texts(texts)
    detected_ids = {
        row.doc_id
        for row in find_duplicate_passages(documents(spark, texts, 3)).collect()
    }
    assert len(detected_ids & near_duplicate_ids) >= 0.9 * len(near_duplicate_ids)
    assert candidate_ids <= detected_ids <= near_duplicate_ids


def test_tile_size_does_not_affect_results(spark):
    rng = random.Random(2)
    texts = [generate_text("versions", 150)]
    for _ in range(60):
        texts.append(replace_words(rng.choice(texts), *rng.sample(range(150), 2)))
    docs = documents(spark, texts, 3)
    untiled, tiled = (
        rows(
            remove_duplicate_passages(docs, PassageSettings(tile_runs=size)),
            "doc_id",
            "text",
        )
        for size in (1_000, 3)
    )
    assert untiled == tiled


def test_overlapping_excerpts_and_periodic_texts(spark):
    rng = random.Random(1)
    source = words("source", 600)
    starts = [rng.randrange(550) for _ in range(120)]
    texts = [
        " ".join(source[start : start + rng.randint(40, 90)] + words(start, 20))
        for start in starts
    ]
    texts += ["la " * 70, "la " * 5_000, "tick tock " * 40, "tock tick " * 400]
    result_df = remove_duplicate_passages(documents(spark, texts, 3))
    assert assert_exact_duplicates_removed(texts, result_df) > 5_000


def test_query_removes_all_exact_duplicate_passages(spark, folders):
    texts = rows(
        spark.read.parquet(f"{folders['tiny']}/documents.parquet"), "doc_id", "text"
    )
    result_df = queries.deduplicated_passages(spark, folders["tiny"])
    assert assert_exact_duplicates_removed([text for _, text in texts], result_df)
    assert result_df.where("removed_bytes > 0").count() < len(texts) / 4


def test_edge_case_rows(odd):
    actual = rows(remove_duplicate_passages(odd), "doc_id", "text")
    assert actual == list(
        zip(
            EDGE_CASE_IDS,
            [LONG_TEXT, "", "", " \n\t", generate_text(4, 80), "other", ""],
        )
    )


def test_empty_input(empty):
    assert remove_duplicate_passages(empty).isEmpty()
