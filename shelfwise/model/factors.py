"""The factor model: one vector per user and per book, whose dot product predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit

SIDES = ("user", "book")


@dataclass(frozen=True)
class FactorModel:
    """Two tables of vectors.

    Attributes:
        users: ``user_id bigint, features array<float>``, one row per id.
        books: ``book_id bigint, features array<float>``, one row per id.
        known_rank: The vector length, if the maker knows it. That saves looking it up.
    """

    users: DataFrame
    books: DataFrame
    known_rank: int | None = None

    @cached_property
    def rank(self) -> int:
        """The length of the vectors."""
        return (
            get_vector_dimension(self.books)
            if self.known_rank is None
            else self.known_rank
        )

    def side(self, side: str) -> DataFrame:
        """The vectors of the side named ``user`` or ``book``."""
        return (self.users, self.books)[SIDES.index(side)]

    def extended(self, side: str, vectors: DataFrame) -> FactorModel:
        """The model with more vectors on one side."""
        more = self.side(side).union(vectors.select(f"{side}_id", "features"))
        return replace(self, **{f"{side}s": more})

    def vectors(self) -> DataFrame:
        """Both sides in one table of ``side``, ``id`` and ``features``."""
        users, books = (
            table.select(
                lit(side).alias("side"), col(f"{side}_id").alias("id"), "features"
            )
            for side, table in zip(SIDES, (self.users, self.books))
        )
        return users.union(books)


def other_side(side: str) -> str:
    """``book`` for ``user``, and ``user`` for ``book``."""
    return SIDES[1 - SIDES.index(side)]


def get_vector_dimension(vectors: DataFrame) -> int:
    """The common length of the ``features`` in a table, or 0 if it is empty."""
    first = vectors.select(array_size("features")).first()
    return first[0] if first else 0
