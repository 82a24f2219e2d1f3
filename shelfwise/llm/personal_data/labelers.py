"""Labeling functions over a candidate's ``kind``, ``span`` and ``before``/``after`` context.

A labeler votes 1 for personal data, -1 against, or 0 to abstain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, least, length, lit, log2, when

from shelfwise.llm.personal_data.kinds import (
    NEGATIVE_CUES,
    NAME_STOPWORDS,
    ENTITY_TYPES,
    POSSESSIVE_PRONOUNS,
    EntityType,
    build_keyword_pattern,
)

# Allow at most three words between a cue and its span.
_CUE_GAP_PATTERN = r"\P{L}*+(?:\p{L}++\P{L}*+){0,3}+$"
_PLACEHOLDER_PATTERN = r"(.)\1{6}|1234567|^(\p{L}++) \2$"


def build_labeler_votes() -> dict[str, Column]:
    """Build a vote column for each labeler: two regex, two gazetteer and three context labelers."""
    span, before = col("span"), col("before")

    def vote_by_format(entity_type: EntityType) -> Column:
        return (
            entity_type.check(span).cast("int") * 2 - 1 if entity_type.check else lit(0)
        )

    def vote_by_gazetteer(entity_type: EntityType) -> Column:
        has_match = span.rlike(entity_type.known) if entity_type.known else lit(False)
        return when(has_match, 1).otherwise(-(entity_type.needs == "gazetteer"))

    def vote_by_cue(entity_type: EntityType) -> Column:
        has_match = before.rlike(
            build_keyword_pattern(entity_type.cues.split()) + _CUE_GAP_PATTERN
        )
        return when(has_match, 1).otherwise(-(entity_type.needs == "cue"))

    is_name_or_address = col("kind").isin("name", "address")
    return {
        "form": _vote_by_entity_type(vote_by_format),
        "filler": -span.rlike(_PLACEHOLDER_PATTERN).cast("int"),
        "gazetteer": _vote_by_entity_type(vote_by_gazetteer),
        "impersonal": -(
            is_name_or_address & span.rlike(build_keyword_pattern(NAME_STOPWORDS))
        ).cast("int"),
        "cue": _vote_by_entity_type(vote_by_cue),
        "counter_cue": -before.rlike(
            build_keyword_pattern(NEGATIVE_CUES) + r"\P{L}*+$"
        ).cast("int"),
        "owner": before.rlike(
            build_keyword_pattern(POSSESSIVE_PRONOUNS) + _CUE_GAP_PATTERN
        ).cast("int"),
    }


def build_shape_features() -> dict[str, Column]:
    """Build the low-cardinality features that the classifier uses alongside the votes."""
    before, after = col("before"), col("after")
    return {
        "size": least(floor(log2(length("span"))), lit(7)).cast("int"),
        "assigned": before.rlike("[:=][ \"']*+$").cast("int"),
        "opens_line": before.rlike(r"\n *+\z").cast("int"),
        "in_path": (before.endswith("/") | after.startswith("/")).cast("int"),
    }


def _vote_by_entity_type(vote_fn: Callable[[EntityType], Column]) -> Column:
    cases = [
        when(col("kind") == entity_type.name, vote_fn(entity_type))
        for entity_type in ENTITY_TYPES
    ]
    return coalesce(*cases, lit(0))
