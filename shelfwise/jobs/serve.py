"""Build the serving tables and serve requests from them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.functions.ratings import LIKED_THRESHOLD
from shelfwise.operators import popularity, search, serving
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.operators.spelling import suggest_spellings
from shelfwise.operators.title_match import trigram_counts
from shelfwise.session import run_in_parallel
from shelfwise.sources import csv_files, files

_BUILD_MARKER = "_BUILT"


@dataclass(frozen=True)
class ServingTables:
    """Persisted tables for serving single requests or DataFrames of requests.

    Attributes:
        ratings: Prepared ratings with typed columns.
        book_stats: Rater count and mean rating per book.
        recommendations: Distinct user-book pairs with title and rater count, sorted by user.
        trigrams: Number of titles containing each trigram, used to guide the search.
    """

    ratings: DataFrame
    book_stats: DataFrame
    recommendations: DataFrame
    trigrams: DataFrame

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        ratings_path: str,
        recommendations_path: str,
        output_path: str,
    ) -> ServingTables:
        """Overwrite the serving tables from the prepared ratings and exported recommendations."""
        ratings = csv_files.read_ratings(spark, ratings_path)
        recs = csv_files.read_recommendations(spark, recommendations_path)
        table_paths = _get_table_paths(output_path)
        ratings = files.write_table(ratings, table_paths[0])
        stats = files.write_table(popularity.item_stats(ratings), table_paths[1])
        enriched = serving.enrich_recommendations(recs, stats)
        writes = [
            partial(
                files.write_lookup_table,
                enriched,
                table_paths[2],
                *serving.USER_BOOK_KEY,
            ),
            partial(files.write_table, trigram_counts(stats), table_paths[3]),
        ]
        enriched, trigrams = run_in_parallel(spark, lambda write: write(), writes)
        build_metadata = {"build": uuid.uuid4().hex}
        for table_path in table_paths:
            files.write_note(spark, f"{table_path}/{_BUILD_MARKER}", build_metadata)
        return cls(ratings, stats, enriched, trigrams)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ServingTables:
        """Load the tables after checking that all come from the same completed :meth:`build`."""
        first, *others = (
            files.read_json_metadata(spark, f"{table_path}/{_BUILD_MARKER}")
            for table_path in _get_table_paths(path)
        )
        if first is None or any(other != first for other in others):
            raise FileNotFoundError(
                f"No finished serving tables at {path}. Run 'build-serving'."
            )
        return cls(*map(spark.read.parquet, _get_table_paths(path)))

    def recommend(self, user: str | DataFrame) -> DataFrame:
        """Return ranked recommendations for a user id string or a DataFrame of requests.

        A DataFrame must have ``request_id`` and ``user_text`` columns. Unknown users produce no
        rows, and neither do invalid ids in a DataFrame.

        Raises:
            ValueError: If a single id is not a whole number written in digits.
        """
        if isinstance(user, DataFrame):
            requests = user
            recs = serving.filter_to_requested_users(self.recommendations, user)
        else:
            requests = self._one_request(user_text=user)
            user_id = serving.parse_user_ids(requests).first().user_id
            if user_id is None:
                raise ValueError(
                    f"{user!r} is not a user id; ids consist of the digits 0 to 9"
                )
            recs = self.recommendations.filter(col("user_id") == user_id)
        return serving.user_recommendations(requests, recs)

    def search(
        self,
        query: str | DataFrame,
        liked_threshold: float = LIKED_THRESHOLD,
        n: int = DEFAULT_TOP_N,
        literal: bool = False,
    ) -> DataFrame:
        """Return matching books, the users who liked them and similar books for each query.

        ``query`` is a string or a DataFrame with ``request_id`` and ``query_text`` columns.
        Unmatched queries produce no rows, and neither do invalid queries in a DataFrame.

        Raises:
            ValueError: If a single query is blank or not a valid regular expression.
        """
        is_single = not isinstance(query, DataFrame)
        searches = search.parse_searches(
            self._one_request(query_text=query) if is_single else query
        )
        if is_single and (
            error := search.distinct_queries(searches, literal).first().fault
        ):
            raise ValueError(f"The query {query!r} is {error}")
        return search.search(
            searches,
            self.ratings,
            self.book_stats,
            liked_threshold,
            n,
            literal,
            self.trigrams,
        )

    def suggest(self, query: str) -> DataFrame:
        """Return one row with the query's spelling correction, if any, and its best match."""
        return suggest_spellings(self._one_request(query_text=query), self.book_stats)

    def popular(
        self, n: int = DEFAULT_TOP_N, min_users: int = popularity.MIN_RATERS
    ) -> DataFrame:
        """Return the ``n`` most rated books and the ``n`` highest rated with enough raters."""
        return popularity.leaderboards(self.book_stats, min_users, n)

    def _one_request(self, **columns: str) -> DataFrame:
        request = self.ratings.sparkSession.range(1, 2, numPartitions=1).toDF(
            "request_id"
        )
        return request.withColumns(
            {name: lit(value).cast("string") for name, value in columns.items()}
        )


def _get_table_paths(path: str) -> list[str]:
    return [f"{path}/{table.name}" for table in fields(ServingTables)]
