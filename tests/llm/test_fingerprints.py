"""Tests that compare I-Match fingerprints with their underlying term sets."""

import math
from collections import Counter

from pyspark.sql.functions import avg, col

from shelfwise.llm.fingerprints import (
    fingerprint_documents,
    fit_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    documents,
    replace_words,
    generate_text,
    words,
)
from tests.support import rows, table

CORPUS = [generate_text(seed, 300) for seed in range(60)]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    texts = [
        *CORPUS,
        CORPUS[0].upper(),
        ", ".join(reversed(CORPUS[1].split())),
        f"{CORPUS[2]} new",
    ]
    doc_freqs = Counter(
        word for text in texts for word in set(text.lower().replace(",", "").split())
    )
    lexicon = {
        word
        for word, count in doc_freqs.items()
        if 1 <= math.log(len(texts) / count) <= 4
    }
    term_sets = [
        frozenset(text.lower().replace(",", "").split()) & lexicon for text in texts
    ]
    docs = documents(spark, texts, 3)
    actual = rows(fingerprint_documents(docs, fit_lexicon(docs, 1, 4)))
    assert [n_terms for _, n_terms, _ in actual] == list(map(len, term_sets))
    fingerprints = [fingerprint for *_, fingerprint in actual]
    assert (
        list(map(fingerprints.index, fingerprints))
        == list(map(term_sets.index, term_sets))
        == [*range(60), 0, 1, 2]
    )


def test_similarity_decreases_with_edit_size(spark):
    lexicon = fit_lexicon(documents(spark, CORPUS))
    lightly_edited = [replace_words(text, 7, 70, 170) for text in CORPUS]
    half_replaced = [
        " ".join(words(seed, 150) + words((seed + 1) % 60, 150)) for seed in range(60)
    ]
    texts = [*CORPUS, *lightly_edited, *half_replaced, *CORPUS[1:], CORPUS[0]]
    fingerprints = [
        row[-1] for row in rows(fingerprint_documents(documents(spark, texts), lexicon))
    ]
    pairs = [
        (i // 60, fingerprints[i % 60], other) for i, other in enumerate(fingerprints)
    ]
    pairs = table(spark, "edit int, one string, other string", pairs)
    means = pairs.groupBy("edit").agg(
        avg(fingerprint_similarity(col("one"), col("other")))
    )
    identical, small_edit, half_overlap, unrelated = (mean for _, mean in rows(means))
    assert (
        identical == 1
        and small_edit > 0.9
        and 0.15 < half_overlap < 0.5
        and unrelated < 0.06
    )


def test_similarity_remains_accurate_for_large_term_sets(spark):
    # Each pair has 30,000 distinct terms, 12,000 of which appear in both texts.
    texts = [
        " ".join(f"p{pair}t{term}" for term in range(start, start + 21_000))
        for pair in range(10)
        for start in (0, 9_000)
    ]
    fingerprints = [
        row[-1] for row in rows(fingerprint_documents(documents(spark, texts, 3)))
    ]
    pairs = table(
        spark, "one string, other string", zip(fingerprints[::2], fingerprints[1::2])
    )
    [(mean,)] = rows(pairs.agg(avg(fingerprint_similarity(col("one"), col("other")))))
    assert 0.2 < mean < 0.5


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    actual = rows(
        fingerprint_documents(odd, fit_lexicon(odd, 1, 8)), "doc_id", "fingerprint"
    )
    assert [doc_id for doc_id, _ in actual] == EDGE_CASE_IDS
    fingerprints = [fingerprint for _, fingerprint in actual]
    assert list(map(fingerprints.index, fingerprints)) == [0, 1, 1, 3, 4, 5, 0]
    assert fingerprint_documents(empty).isEmpty()
