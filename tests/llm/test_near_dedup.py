"""Check near-duplicate clusters against brute force, and BagMinHash against weighted Jaccard."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import near_dedup, queries
from shelfwise.llm.kernels.bag_min_hash import bag_min_hash
from shelfwise.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, replace_words, generate_text
from tests.support import rows, table


def cluster_by_brute_force(texts):
    shingle_counts = []
    for text in texts:
        words = text.lower().split()
        shingle_counts.append(
            Counter(
                tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))
            )
        )
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_counts), 2):
        if not left.keys().isdisjoint(right):
            overlap = (left & right).total()
            if overlap / (left.total() + right.total() - overlap) >= 0.8:
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([3], [4]),
        ([1, 50, 7], [9, 20, 7]),
        ([9_000, 1], [10_000, 5]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    weights = np.array([ours, theirs])
    bag_ids, elements = np.nonzero(weights)
    hashes = np.random.default_rng(1).integers(2**63, size=len(ours)).astype(np.uint64)
    left_sig, right_sig = bag_min_hash(
        hashes[elements], weights[bag_ids, elements], bag_ids, 20_000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(similarity, abs=0.012)


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateSettings(),
        NearDuplicateSettings(leaders=1, crowd=3, block_shingles=4_000),
    ],
)
def test_clusters_near_threshold_match_brute_force(spark, settings):
    rng = random.Random(3)
    texts = [generate_text(seed, 60) for seed in range(30)]
    for group, (length, group_size, max_edits) in enumerate(
        [(150, 120, 5), (515, 20, 14), (40, 10, 2)]
    ):
        base = generate_text(f"family {group}", length)
        for _ in range(group_size):
            text = replace_words(
                base, *rng.sample(range(length), rng.randint(1, max_edits))
            )
            texts.append(text + " more" * rng.randint(0, 3))
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    assert 40 < len({cluster_id for _, cluster_id in expected}) < 150
    clusters_df = cluster_near_duplicates(documents(spark, texts, 3), settings)
    assert rows(clusters_df, "doc_id", "class_id") == expected


def test_query_matches_brute_force(spark, folders):
    texts = rows(
        spark.read.parquet(f"{folders['tiny']}/documents.parquet"), "doc_id", "text"
    )
    clusters_df = queries.near_duplicate_clusters(spark, folders["tiny"])
    assert rows(clusters_df, "doc_id", "class_id") == cluster_by_brute_force(
        [row[1] for row in texts]
    )


def test_repeated_shingles_count_and_threshold_is_inclusive(spark):
    texts = ["la " * 104, "LA " * 84, "la " * 60, "a b c", "a b d"]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert [row[1:] for row in rows(clusters_df)] == [
        (0, 2, True),
        (0, 2, False),
        (2, 1, True),
        (3, 1, True),
        (4, 1, True),
    ]


def test_large_near_duplicate_cluster_skips_tiling(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_tile_links")
    texts = [f"{generate_text('hot', 100)} page {i}" for i in range(1_500)]
    clusters_df = cluster_near_duplicates(documents(spark, texts, 3))
    assert rows(clusters_df.select("class_id", "class_size").distinct()) == [(0, 1_500)]


def test_documents_sharing_only_a_passage_are_pruned_from_skewed_buckets(
    spark, monkeypatch
):
    passage = generate_text("passage", 104)
    settings = NearDuplicateSettings(leaders=1, crowd=20)
    texts = [f"{passage} {generate_text(seed, 30)}" for seed in range(300)]
    # With 25 extra words, a text's similarity to the passage is exactly at the threshold.
    texts += [
        f"{passage} {generate_text(f'tail {length}', length)}"
        for length in (26, 25, 24)
    ] + [passage]
    tile_links = near_dedup._tile_links
    skewed_doc_ids = []

    def spy_tile_links(members_df, *args):
        skewed_doc_ids.extend(
            rows(members_df.filter("components > 20").select("doc_id").distinct())
        )
        return tile_links(members_df, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    clusters_df = cluster_near_duplicates(documents(spark, texts, 3), settings)
    actual = rows(clusters_df, "doc_id", "class_id")
    assert actual == cluster_by_brute_force(texts)
    assert actual[300:] == [(300, 300), (301, 301), (302, 301), (303, 301)]
    assert (303,) in skewed_doc_ids and min(skewed_doc_ids) >= (300,)


def test_edge_case_rows(odd):
    large_id = 2**62
    assert rows(cluster_near_duplicates(odd), "doc_id", "class_id") == [
        (-large_id, -large_id),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (large_id, -large_id),
    ]
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert rows(deduped_df, "doc_id") == [(None,), (-large_id,), (1,), (4,), (5,), (5,)]


def test_drops_only_near_duplicates_when_ids_are_repeated_or_null(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    expected = {(1, text_a), (1, text_b), (None, text_c)}
    duplicates = [
        (None, replace_words(text_a, 50)),
        (2, replace_words(text_b, 50)),
        (None, text_c),
    ]
    actual = rows(
        drop_near_duplicates(
            table(spark, "doc_id bigint, text string", [*expected, *duplicates])
        )
    )
    assert Counter(actual) == Counter(expected)


def test_empty_input(empty):
    assert cluster_near_duplicates(empty).isEmpty()
