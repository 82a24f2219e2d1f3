"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

Common and rare terms are ignored, so most small edits leave a text's sorted terms unchanged. To
tolerate other edits, the lexicon is also repeatedly subsampled by half in several independent
*chains*, and the text's terms in each of those subsets are hashed as well.

The fingerprint format is ``whole/chain/chain/...``, where ``whole`` hashes all the text's lexicon
terms and each chain is a dot-separated list of subset hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    getbit,
    greatest,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.documents import select_document_texts, sanitize_text
from shelfwise.llm.expressions import let
from shelfwise.operators.joins import materialize_for_join

NUM_CHAINS = 8

# Each subsampling round uses the next bit of a term's 64-bit hash.
_LAST_BIT = 63


def fit_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
) -> DataFrame:
    """Return the hashed ``term`` values whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(documents / documents with the term)``. Terms are lowercased runs of letters and
    digits. The result is materialized for use in joins.
    """
    texts = select_document_texts(docs)
    frequencies = (
        texts.select(explode(_hash_distinct_terms()).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(texts.count() / col("count"))
    return materialize_for_join(
        frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    )


def fingerprint_documents(
    docs: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_terms`` and ``fingerprint`` for each document.

    By default the lexicon is fitted on ``docs``. Rows are deduplicated by id, and rows with a null
    id are dropped.
    """
    lexicon = fit_lexicon(docs) if lexicon is None else lexicon
    return fingerprint_texts(select_document_texts(docs), lexicon, ["doc_id"])


def fingerprint_texts(
    df: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    num_chains: int = NUM_CHAINS,
) -> DataFrame:
    """Return ``keys``, ``passthrough_cols``, ``n_terms`` and ``fingerprint`` for each row.

    ``keys`` must uniquely identify a row. Identical texts have identical fingerprints. A text with
    no lexicon terms, such as a null or empty one, is hashed directly so that it matches only exact
    duplicates. With a small lexicon, input already partitioned by one of the keys is not reshuffled.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    metadata = struct(
        xxhash64(sanitize_text()).alias("digest"),
        struct(*passthrough_cols).alias("carried"),
    )
    terms = df.select(
        *(col(key).alias(name) for key, name in zip(keys, key_aliases)),
        metadata.alias("once"),
        _hash_distinct_terms().alias("terms"),
    ).select(*key_aliases, "once", posexplode_outer("terms").alias("place", "term"))
    # Always keep the row of a text's first term, since it carries the per-text metadata.
    is_first = coalesce("place", lit(0)) == 0
    texts = (
        terms.join(lexicon.withColumn("known", col("term")), "term", "left")
        .filter(col("known").isNotNull() | is_first)
        .groupBy(*key_aliases)
        .agg(
            sort_array(collect_list("known")).alias("terms"),
            first(when(is_first, col("once")), ignorenulls=True).alias("once"),
        )
    )
    chain_hashes = transform(sequence(lit(1), lit(num_chains)), _chain)
    fingerprint = when(
        size("terms") > 0, concat_ws("/", F.hex(xxhash64("terms")), chain_hashes)
    )
    return texts.select(
        *(col(name).alias(key) for key, name in zip(keys, key_aliases)),
        *(col("once.carried")[name].alias(name) for name in passthrough_cols),
        size("terms").cast("bigint").alias("n_terms"),
        fingerprint.otherwise(F.hex("once.digest")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of chains in which two fingerprints match on a non-empty subset.

    The score is 1 for equal fingerprints, otherwise slightly below the terms' Jaccard similarity.
    """

    def chains_match(left_chain: Column, right_chain: Column) -> Column:
        return arrays_overlap(split(left_chain, r"\."), split(right_chain, r"\."))

    def compute_match_ratio(flags: Column) -> Column:
        matches = F.filter(flags, lambda is_match, index: is_match & (index > 0))
        return size(matches) / greatest(size(flags) - 1, lit(1))

    match_flags = zip_with(split(left, "/"), split(right, "/"), chains_match)
    return when(left == right, 1.0).otherwise(let(match_flags, compute_match_ratio))


def _hash_distinct_terms() -> Column:
    words = regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{N}]++"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _short_hash(terms: Column) -> Column:
    return F.hex(shiftrightunsigned(xxhash64(terms), 32))


def _chain(chain: Column) -> Column:
    """Hash the sorted ``terms`` left after each subsampling round, until none remain."""

    def subsample(state: Column, level: Column) -> Column:
        def build_next_state(remaining: Column) -> Column:
            digest = when(size(remaining) > 0, _short_hash(remaining))
            hashes = concat_ws(".", state["hashes"], digest)
            return struct(remaining.alias("draws"), hashes.alias("hashes"))

        sampled = F.filter(
            state["draws"], lambda term_hash: getbit(term_hash, level) == 0
        )
        return when(size(state["draws"]) > 0, let(sampled, build_next_state)).otherwise(
            state
        )

    def init_state(term_hashes: Column) -> Column:
        return struct(
            term_hashes.alias("draws"), _short_hash(term_hashes).alias("hashes")
        )

    initial = let(transform("terms", lambda term: xxhash64(chain, term)), init_state)
    return aggregate(sequence(lit(1), lit(_LAST_BIT)), initial, subsample)["hashes"]
