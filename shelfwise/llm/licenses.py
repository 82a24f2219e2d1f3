"""License detection by matching digests of canonicalized text.

Canonicalization lowercases the text, strips copyright lines, list markers, articles, punctuation
and whitespace, and normalizes spelling variants. The catalog is checked for the whole document,
each paragraph and line, and any span between the opening and closing words of a BSD or ISC
license, so notices and headers embedded in other text are also detected. Only exact matches count,
so a modified license or a sentence that merely mentions one is not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from shelfwise.llm.documents import select_document_texts, sanitize_text
from shelfwise.llm.expressions import let, literal
from shelfwise.llm.license_texts import (
    CATEGORIES,
    FULL_TEXT_DIGESTS,
    HEADER_DELIMITERS,
    iter_known_licenses,
)
from shelfwise.operators.joins import materialize_for_join

# Maps equivalent spellings in license text, written without spaces, to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "undertermsof": "under",
    "version": "",
    "whilst": "while",
}

_COMMENT_PREFIX_PATTERN = r"[ \t#*/;%!<>-]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©0-9<\[])|\(c\) *+[0-9]|©)[^\n]*+"
    rf"(?:\n{_COMMENT_PREFIX_PATTERN}all rights reserved)?"
)
_LIST_MARKER_PATTERN = r"\(?(?:[0-9]{1,2}|[a-z])[.)](?=[ \t]++\S)"
_LINE_PREFIX_PATTERN = (
    rf"\n{_COMMENT_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)
_NON_WORD_PATTERN = r"[^\p{L}\p{N}\n]"
# A run of non-word characters and an optional article. Lines are prefixed with a space so that
# leading articles are removed too.
_IGNORED_TEXT_PATTERN = rf"{_NON_WORD_PATTERN}++(?:(?:the|an?)(?![\p{{L}}\p{{N}}]))?"


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Return built-in licenses and notices as ``license``, ``category`` and ``text`` or ``digest``."""
    entries = [
        *iter_known_licenses(),
        *((*metadata, None, digest) for *metadata, digest in FULL_TEXT_DIGESTS),
    ]
    entries = spark.range(1).select(explode(literal(entries, "array<array<string>>")))
    column_names = ("license", "category", "text", "digest")
    return entries.select(
        *(get("col", index).alias(name) for index, name in enumerate(column_names))
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's sorted ``licenses`` and their most restrictive ``category``.

    ``is_license_text`` is true if the entire document is a license or notice. Use
    ``canonical_sha256`` to count unknown licenses and add them to a ``catalog``. Documents with no
    match, including null or empty texts, get an empty list and a null category. Rows are
    deduplicated by id, and rows with a null id are dropped. A document that matches a license in
    full is not also tagged with the notices it quotes.
    """
    catalog = build_default_catalog(docs.sparkSession) if catalog is None else catalog
    digest_cols = ["digest"] if "digest" in catalog.columns else []
    digest = coalesce(*digest_cols, _compute_digest(_normalize_lines(sanitize_text())))
    lookup = catalog.select("license", "category", digest.alias("digest"))
    lookup = materialize_for_join(
        lookup.filter(col("digest") != _compute_digest(lit(""))).distinct()
    )

    normalized = select_document_texts(docs).select(
        "doc_id", _normalize_lines(col("text")).alias("bare")
    )
    parts = split("bare", "\n\n"), split("bare", "\n"), _extract_headers(col("bare"))
    segments = concat(array("bare"), *parts)
    segments = normalized.select(
        "doc_id", posexplode(array_distinct(segments)).alias("place", "unit")
    )
    digests = segments.select(
        "doc_id", "place", _compute_digest(col("unit")).alias("digest")
    )

    is_whole_doc = col("place") == 0
    restrictiveness = array_position(lit(list(CATEGORIES)), col("category"))
    is_license_text = is_whole_doc & col("license").isNotNull()
    whole_doc_licenses = collect_set(when(is_whole_doc, col("license")))
    licenses = when(F.max(is_license_text), whole_doc_licenses).otherwise(
        collect_set("license")
    )
    return (
        digests.join(lookup, "digest", "left")
        .filter(is_whole_doc | col("license").isNotNull())
        .groupBy("doc_id")
        .agg(
            sort_array(licenses).alias("licenses"),
            F.max(struct(is_license_text, restrictiveness, "category"))[
                "category"
            ].alias("category"),
            F.max(is_license_text).alias("is_license_text"),
            F.max(when(is_whole_doc, col("digest"))).alias("canonical_sha256"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce each line to its significant letters and digits. Lines left empty separate paragraphs."""
    lines = regexp_replace(concat(lit("\n"), lower(text)), _LINE_PREFIX_PATTERN, "\n")
    padded = replace(replace(lines, lit("\n"), lit("\n ")), lit(" & "), lit(" and "))
    return regexp_replace(padded, _IGNORED_TEXT_PATTERN, "")


def _extract_headers(lines: Column) -> Column:
    """Extract the spans bounded by each pair of ``HEADER_DELIMITERS``, ignoring line breaks."""

    def extract_spans(joined: Column) -> Column:
        patterns = (
            f"{start}(?:(?!{start}|{end}).)*+{end}" for start, end in HEADER_DELIMITERS
        )
        return concat(
            *(regexp_extract_all(joined, lit(pattern), 0) for pattern in patterns)
        )

    return let(replace(lines, lit("\n")), extract_spans)


def _compute_digest(lines: Column) -> Column:
    canonical = replace(lines, lit("\n"))
    for variant, replacement in SPELLING_VARIANTS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return sha2(canonical, 256)
