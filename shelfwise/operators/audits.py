"""Data quality reports on the preparation pipeline and on supplied ratings files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shelfwise.functions.bibliography import normalize_isbn
from shelfwise.functions.parsing import is_present
from shelfwise.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    finite_or_null,
    has_ids,
    has_id_outside_int32,
    is_valid_rating_row,
)
from shelfwise.operators.activity import MIN_RATINGS, frequent
from shelfwise.operators.blocks import block_count
from shelfwise.operators.cleaning import (
    CLEAN,
    IMPLICIT,
    catalog_titles,
    coerce_ratings,
    to_model_input,
)
from shelfwise.operators.joins import (
    explode_salts,
    salt_count,
    skew_safe_join,
    union_by_name,
    salt_hot_keys,
)
from shelfwise.operators.reports import report_lines, total
from shelfwise.sources.scratch import materialize

STAGES = ("raw", "parsed", "clean", "active", "popular", "titled")
SWEEP_THRESHOLDS = (5, 10, 20, 50)

_TASK_ROWS = 1_000_000
_LANE_ROWS = 100_000


def preparation_funnel(
    books: DataFrame,
    raw: DataFrame,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
) -> DataFrame:
    """Count the ``ratings``, ``users`` and ``isbns`` remaining after each preparation ``stage``.

    Users and ISBNs are counted by the last stage they reach. Joins use fixed-size partitions, and
    hot keys such as best sellers are salted across several.
    """
    stage_ids = {name: i for i, name in enumerate(STAGES)}
    status = col("status")
    last_stage = col("reach")
    parsed = when(status == CLEAN, stage_ids["clean"]).when(
        status == IMPLICIT, stage_ids["parsed"]
    )
    typed = materialize(
        coerce_ratings(raw).select(
            "user_id", "isbn", parsed.otherwise(stage_ids["raw"]).alias("reach")
        )
    )

    def advance_stage(
        df: DataFrame, passing_keys: DataFrame, key: str, salt_by: str
    ) -> DataFrame:
        """Keep the rows matching ``passing_keys``, taking ``reach`` from the matched key."""
        num_partitions = block_count(raw.sparkSession, df.count(), _TASK_ROWS)
        salted = salt_hot_keys(df.select(key, salt_by), key, salt_by, _LANE_ROWS).drop(
            "lanes"
        )
        salt = explode_salts(salt_count(col("ratings"), _LANE_ROWS)).alias("lane")
        partitioned = salted.repartition(num_partitions, key, "lane")
        joined = skew_safe_join(
            partitioned, passing_keys.select(key, "reach", salt), [key, "lane"]
        )
        return materialize(joined.select("user_id", "isbn", "reach"))

    clean = typed.filter(last_stage == stage_ids["clean"])
    users = frequent(clean, "user_id", min_user).withColumn(
        "reach", lit(stage_ids["active"])
    )
    active = advance_stage(clean, users, "user_id", "isbn")
    isbns = frequent(active, "isbn", min_item).join(
        _catalog_isbns(books), "isbn", "left"
    )
    isbn_stage = when(col("titled"), stage_ids["titled"]).otherwise(
        stage_ids["popular"]
    )
    popular = advance_stage(
        active, isbns.withColumn("reach", isbn_stage), "isbn", "user_id"
    )

    all_stages = union_by_name(typed, active, popular)
    counts = [all_stages.groupBy("reach").agg(count("*").alias("ratings"))]
    for key, name in (("user_id", "users"), ("isbn", "isbns")):
        last_stage_per_key = all_stages.groupBy(key).agg(F.max("reach").alias("reach"))
        counts.append(last_stage_per_key.groupBy("reach").agg(count(key).alias(name)))

    def build_stage_metrics(name: str) -> list[Column]:
        # A row can appear in all three unioned DataFrames, so count only this stage's copy.
        end = min(
            stage_ids[s]
            for s in ("clean", "active", "titled")
            if stage_ids[s] >= stage_ids[name]
        )
        return [
            lit(name).alias("stage"),
            total(when(last_stage.between(stage_ids[name], end), col("ratings"))).alias(
                "ratings"
            ),
            *(
                total(when(last_stage >= stage_ids[name], col(c))).alias(c)
                for c in ("users", "isbns")
            ),
        ]

    return report_lines(union_by_name(*counts), map(build_stage_metrics, STAGES))


def threshold_sweep(
    clean: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the ratings, users and ISBNs retained for each pair of user and ISBN thresholds.

    For each user threshold, an ISBN's *support* is its row count from qualifying users. A user
    passes an ISBN threshold if their highest-support ISBN does, which avoids replicating rows.
    """
    clean = materialize(clean.select("user_id", "isbn"))
    active = skew_safe_join(
        clean, frequent(clean, "user_id", min(thresholds)), "user_id"
    )
    support_cols = {min_user: f"support_{min_user}" for min_user in thresholds}
    isbns = materialize(
        active.groupBy("isbn").agg(
            *(
                count_if(col("ratings") >= t).alias(name)
                for t, name in support_cols.items()
            )
        )
    )
    users = (
        active.join(isbns, "isbn")
        .groupBy("user_id")
        .agg(
            *(
                F.max(when(col("ratings") >= t, col(s))).alias(s)
                for t, s in support_cols.items()
            )
        )
    )

    def build_threshold_metrics(min_user: int, min_item: int) -> list[Column]:
        is_retained = col(support_cols[min_user]) >= min_item
        is_user = col("isbn").isNull()
        return [
            lit(min_user).alias("min_user"),
            lit(min_item).alias("min_item"),
            total(when(is_retained & ~is_user, col(support_cols[min_user]))).alias(
                "ratings"
            ),
            count_if(is_retained & is_user).alias("users"),
            count_if(is_retained & ~is_user).alias("isbns"),
        ]

    entities = union_by_name(isbns, users)
    return report_lines(
        entities,
        (
            build_threshold_metrics(user, item)
            for user in thresholds
            for item in thresholds
        ),
    )


def untitled_isbns(
    books: DataFrame,
    clean: DataFrame,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
) -> DataFrame:
    """Report rated ISBNs without a title, the reason, and the number of prepared ratings lost."""
    clean = materialize(clean.select("user_id", "isbn"))
    active = frequent(clean, "user_id", min_user).select(
        "user_id", lit(True).alias("active")
    )
    untitled = skew_safe_join(clean, _catalog_isbns(books), "isbn", "left").filter(
        "titled IS NOT TRUE"
    )
    reason = when(col("titled").isNull(), "not_listed").otherwise("no_title")
    active_count = count("active")
    return (
        skew_safe_join(untitled, active, "user_id", "left")
        .groupBy("isbn", reason.alias("reason"))
        .agg(
            count("*").alias("ratings"),
            count_distinct("user_id").alias("users"),
            when(active_count >= min_item, active_count)
            .otherwise(0)
            .alias("lost_ratings"),
        )
    )


def misspelt_isbns(books: DataFrame, clean: DataFrame) -> DataFrame:
    """Find untitled ISBNs that match exactly one titled ``catalog_isbn`` after normalization."""
    titled = catalog_titles(books).withColumn("bare", normalize_isbn(col("isbn")))
    unambiguous = (
        titled.groupBy("bare")
        .agg(
            F.min("isbn").alias("catalog_isbn"),
            F.min("title").alias("title"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") == 1)
    )
    rated = clean.groupBy("isbn").agg(count("*").alias("ratings"))
    matched = skew_safe_join(
        rated.withColumn("bare", normalize_isbn(col("isbn"))), unambiguous, "bare"
    )
    return matched.filter("isbn <> catalog_isbn").select(
        "isbn", "catalog_isbn", "title", "ratings"
    )


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ``total`` for each data quality ``measure``. A row may count toward several."""
    rating = finite_or_null(col("rating"))
    conditions = {
        "rows": lit(True),
        "null_id": ~has_ids(),
        "no_rating": rating.isNull(),
        "off_scale": ~rating.between(MIN_RATING, MAX_RATING),
        "null_title": col("title").isNull(),
        "wide_id": has_id_outside_int32(),
        "usable": is_valid_rating_row(),
    }
    row_counts = report_lines(
        ratings,
        (
            [lit(name).alias("measure"), count_if(condition).alias("total")]
            for name, condition in conditions.items()
        ),
    )
    pairs = to_model_input(ratings).groupBy("user_id", "book_id").count()
    titles = (
        ratings.select("book_id", "title")
        .dropna()
        .distinct()
        .groupBy("book_id")
        .count()
    )
    duplicates = pairs.agg(lit("repeated_pair"), total(col("count") - 1))
    conflicts = titles.agg(lit("title_conflict"), count_if(col("count") > 1))
    return row_counts.union(duplicates).union(conflicts)


def _catalog_isbns(books: DataFrame) -> DataFrame:
    """Return each distinct catalog ISBN with a ``titled`` flag."""
    return books.groupBy("isbn").agg(bool_or(is_present(col("title"))).alias("titled"))
