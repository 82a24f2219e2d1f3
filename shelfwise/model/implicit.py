"""Implicit-feedback recommendations from all user interactions, rated or not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwise.model.als import fit_als
from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import recommend_top_k
from shelfwise.model.settings import AlsSettings
from shelfwise.operators.ranking import DEFAULT_TOP_N, number_rows
from shelfwise.sources.scratch import materialize

IMPLICIT_ALS_SETTINGS = AlsSettings(confidence=4.0)


@dataclass(frozen=True)
class ImplicitFeedbackModel:
    """A factor model fitted on interactions, with ``isbns`` mapping its book ids to ISBNs.

    Attributes:
        trained: The training pairs, keyed by ``book_id``, if available.
    """

    factors: FactorModel
    isbns: DataFrame
    trained: DataFrame | None = None

    @classmethod
    def fit(
        cls, pairs: DataFrame, settings: AlsSettings = IMPLICIT_ALS_SETTINGS
    ) -> ImplicitFeedbackModel:
        """Fit on distinct pairs of ``user_id`` and ``isbn``."""
        isbns = materialize(
            number_rows(pairs.select("isbn").distinct(), ["isbn"], "book_id")
        )
        train = pairs.join(isbns, "isbn").select(
            "user_id", "book_id", lit(1.0).alias("rating")
        )
        train = materialize(train)
        return cls(fit_als(train, settings), isbns, train)

    def recommend(
        self, seen: DataFrame | None = None, k: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return each user's top ``k`` ISBNs, excluding ``seen`` (default: the training pairs)."""
        excluded = self.trained if seen is None else seen.join(self.isbns, "isbn")
        top_k = recommend_top_k(self.factors, k=k, seen=excluded)
        return top_k.join(self.isbns, "book_id").select(
            "user_id", "pos", "isbn", "score"
        )
