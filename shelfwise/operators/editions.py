"""Entity resolution for ISBNs or book ids that are editions of the same work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    when,
)

from shelfwise.functions.bibliography import (
    normalize_author_name,
    extract_given_name,
    surname_variants,
    split_title,
    word_variants,
)
from shelfwise.functions.parsing import is_present
from shelfwise.operators.cleaning import clean_catalog
from shelfwise.operators.graph import connected_components
from shelfwise.operators.joins import skew_safe_join
from shelfwise.operators.popularity import rating_aggregates
from shelfwise.operators.ranking import top_per_group
from shelfwise.sources.scratch import materialize

_UNKNOWN_AUTHOR_ID = -1


def match_editions(books: DataFrame) -> DataFrame:
    """Map each titled ``isbn`` to its ``work_id`` (the work's minimum ISBN) and ``editions`` count.

    Editions match on main title, author and subtitle, where

    * titles are compared ignoring case, accents, punctuation, notes like "(Reissue)" and
      genres like "A Novel of the Sea";
    * an author's name may be reversed, abbreviated to an initial, or differ by one letter;
    * a missing author, given name or subtitle is imputed from the other editions if unambiguous.

    So "Tide: Ebb" and "Tide: Flood" remain separate works even if a plain "Tide" exists. Matching
    uses only equi-joins, with no pairwise title comparisons.
    """
    author = when(is_present(col("author")), col("author"))
    preferred_row = F.min(
        struct("title", author.isNull(), author.alias("author"))
    ).alias("line")
    deduplicated = clean_catalog(books).groupBy("isbn").agg(preferred_row)
    catalog = deduplicated.select("isbn", "line.title", "line.author")
    editions = materialize(
        catalog.withColumn("parts", split_title(col("title"))).select(
            *catalog.columns,
            *_stem_and_subtitle(),
            normalize_author_name(col("author")).alias("name"),
        )
    )
    editions = _assign_entity_ids(
        editions, "name", surname_variants, ["stem"], "family"
    )
    editions = editions.withColumn("given", extract_given_name(col("name")))
    editions = _assign_entity_ids(
        editions, "given", word_variants, ["stem", "family"], "writer"
    )
    work_key = ["stem", "family", "writer", "subtitle"]
    editions = materialize(
        _fill_nulls_if_unambiguous(editions, "subtitle", work_key[:-1]).fillna(
            {"subtitle": ""}
        )
    )

    works = editions.groupBy(*work_key).agg(
        F.min("isbn").alias("work_id"), count("*").alias("editions")
    )
    return skew_safe_join(editions, works, work_key).select(
        "isbn", "work_id", "editions", "title", "author"
    )


def work_stats(works: DataFrame, clean: DataFrame) -> DataFrame:
    """Aggregate rater count and mean rating over each work's ISBNs from :func:`match_editions`."""
    rated = skew_safe_join(clean, works.select("isbn", "work_id"), "isbn")
    first_editions = works.filter("isbn = work_id").select(
        "work_id", "title", "author", "editions"
    )
    return first_editions.join(
        rated.groupBy("work_id").agg(*rating_aggregates()), "work_id"
    )


def resolve_main_editions(books: DataFrame, stats: DataFrame) -> DataFrame:
    """Map each titled id and each id in ``books`` to its ``main_id``, if it has one.

    Ids belong to the same work if their minimum titles match by the rules of
    :func:`match_editions`. The main edition is the one in ``books`` with the most raters. An id
    whose title is missing or has no alphanumeric characters is treated as a separate work.
    """
    min_title = F.min(struct("title", "rated_by_users")).alias("least")
    titles = stats.groupBy("book_id").agg(min_title).select("book_id", "least.*")
    parsed = titles.withColumn("parts", split_title(col("title"))).filter(
        "size(parts) > 0"
    )
    keyed = materialize(
        parsed.select("book_id", "rated_by_users", *_stem_and_subtitle())
    )
    keyed = _fill_nulls_if_unambiguous(keyed, "subtitle", ["stem"])
    keyed = materialize(keyed.withColumn("key", concat_ws(":", "stem", "subtitle")))
    order = [desc("rated_by_users"), "book_id"]
    main_editions = top_per_group(
        keyed.join(books, "book_id", "left_semi"), ["key"], order, 1
    )
    matched = skew_safe_join(
        keyed, main_editions.select("key", col("book_id").alias("main_id")), "key"
    )
    unmatched = books.join(keyed, "book_id", "left_anti")
    return matched.select("book_id", "main_id").union(
        unmatched.select("book_id", "book_id")
    )


def _stem_and_subtitle() -> tuple[Column, Column]:
    parts = col("parts")
    subtitle = nullif(array_join(F.slice(parts, 2, size(parts)), ":"), lit(""))
    return coalesce(get(parts, 0), "title").alias("stem"), subtitle.alias("subtitle")


def _assign_entity_ids(
    df: DataFrame,
    name_col: str,
    variants_fn: Callable[[Column], Column],
    by: list[str],
    id_col: str,
) -> DataFrame:
    """Assign one entity id to the names in a group that are transitively linked by shared variants.

    A row with a null name gets its group's entity id if there is exactly one.
    """
    names = df.select(*by, name_col).dropna().distinct()
    names = materialize(names.withColumn("node", monotonically_increasing_id()))
    variants = names.select(
        "node", *by, explode(variants_fn(col(name_col))).alias("variant")
    )
    min_nodes = variants.groupBy(*by, "variant").agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    edges = skew_safe_join(variants, min_nodes.filter("n > 1"), [*by, "variant"])
    components = names.join(connected_components(edges), "node", "left")
    entity_ids = components.select(
        *by, name_col, coalesce("component", "node").alias(id_col)
    )
    with_ids = materialize(skew_safe_join(df, entity_ids, [*by, name_col], "left"))
    return _fill_nulls_if_unambiguous(with_ids, id_col, by).fillna(
        {id_col: _UNKNOWN_AUTHOR_ID}
    )


def _fill_nulls_if_unambiguous(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Fill nulls with the group's value if it has exactly one distinct non-null value."""
    fill_value = when(F.min(column) == F.max(column), F.min(column)).alias("agreed")
    joined = skew_safe_join(df, df.groupBy(*by).agg(fill_value), by)
    return joined.withColumn(column, coalesce(column, "agreed")).drop("agreed")
