"""DuckDB reference SQL for the queries in :mod:`shelfwise.plans.preparation`."""

from shelfwise.plans.shared_sql import EVENTS, TRAIN, TYPED_LINES, VALID_RATING_FILTER

PREPARE_RATINGS = f"""
WITH {TYPED_LINES}
SELECT user_id, book_id, rating, title FROM popular JOIN ids USING (isbn) JOIN catalog USING (isbn)
"""

INGEST_CATALOG = f"WITH {TYPED_LINES} SELECT * FROM catalog"

INGEST_RAW_RATINGS = f"""
WITH {TYPED_LINES}
SELECT src_order, user_id, isbn, rating, status FROM typed
"""

ACTIVITY_COUNTS = f"""
WITH {TYPED_LINES}
SELECT 'user' AS level, user_id::VARCHAR AS entity, count(*) AS ratings FROM clean GROUP BY user_id
UNION ALL SELECT 'isbn', isbn, count(*) FROM clean GROUP BY isbn
UNION ALL SELECT 'all', 'all', count(*) FROM clean
"""

ACTIVITY_CORE = f"""
WITH RECURSIVE {TYPED_LINES},
passes AS (
  SELECT src_order, user_id, isbn, rating, false AS stable FROM clean
  UNION ALL
  SELECT src_order, user_id, isbn, rating, stable FROM (
    SELECT *, bool_and(stays) OVER () AS stable FROM (
      SELECT src_order, user_id, isbn, rating,
        count(*) OVER (PARTITION BY user_id) >= 20
          AND count(*) OVER (PARTITION BY isbn) >= 20 AS stays
      FROM passes WHERE NOT stable
    )
  ) WHERE stays
)
SELECT src_order, user_id, isbn, rating FROM passes WHERE stable
"""

ACTIVITY_THRESHOLD_SWEEP = f"""
WITH {TYPED_LINES},
grid AS (FROM unnest([5, 10, 20, 50]) a(min_user), unnest([5, 10, 20, 50]) b(min_item)),
by_user AS (
  SELECT * FROM grid, clean
  QUALIFY count(*) OVER (PARTITION BY min_user, min_item, user_id) >= min_user
),
by_isbn AS (
  SELECT * FROM by_user QUALIFY count(*) OVER (PARTITION BY min_user, min_item, isbn) >= min_item
)
SELECT min_user, min_item, count(isbn) AS ratings, count(DISTINCT user_id) AS users,
  count(DISTINCT isbn) AS isbns
FROM grid LEFT JOIN by_isbn USING (min_user, min_item) GROUP BY min_user, min_item
"""

_STAGE_COUNTS = "count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT isbn) AS isbns"
PREPARATION_FUNNEL = f"""
WITH {TYPED_LINES}
SELECT 'raw' AS stage, {_STAGE_COUNTS} FROM typed
UNION ALL SELECT 'parsed', {_STAGE_COUNTS} FROM typed WHERE status IN ('clean', 'implicit')
UNION ALL SELECT 'clean', {_STAGE_COUNTS} FROM clean
UNION ALL SELECT 'active', {_STAGE_COUNTS} FROM active
UNION ALL SELECT 'popular', {_STAGE_COUNTS} FROM popular
UNION ALL SELECT 'titled', {_STAGE_COUNTS} FROM popular JOIN catalog USING (isbn)
"""

UNTITLED_ISBNS = f"""
WITH {TYPED_LINES}
SELECT isbn,
  CASE WHEN isbn IN (SELECT isbn FROM raw_books) THEN 'no_title' ELSE 'not_listed' END AS reason,
  count(*) AS ratings, count(DISTINCT user_id) AS users,
  coalesce(any_value(ids.ratings), 0) AS lost_ratings
FROM clean LEFT JOIN ids USING (isbn) WHERE isbn NOT IN (SELECT isbn FROM catalog) GROUP BY isbn
"""

_NORMALIZED_ISBN = "regexp_replace(upper(isbn), '^ *ISBN:?|[- ]', '', 'g') AS bare"
MISSPELT_ISBNS = f"""
WITH {TYPED_LINES},
listed AS (
  SELECT isbn AS catalog_isbn, title, {_NORMALIZED_ISBN} FROM catalog
  QUALIFY count(*) OVER (PARTITION BY bare) = 1
),
lost AS (
  SELECT isbn, count(*) AS ratings, {_NORMALIZED_ISBN} FROM clean ANTI JOIN catalog USING (isbn) GROUP BY isbn
)
SELECT isbn, catalog_isbn, title, ratings FROM lost JOIN listed USING (bare)
WHERE regexp_full_match(bare, '[0-9]{{9}}[0-9X]')
"""

ENCODE_BOOK_IDS = f"WITH {TYPED_LINES} SELECT * FROM ids"

EXTEND_BOOK_IDS = f"""
WITH {TYPED_LINES},
by_user AS (
  SELECT * FROM (SELECT DISTINCT received_on AS day FROM clean) JOIN clean ON received_on <= day
  QUALIFY count(*) OVER (PARTITION BY day, user_id) >= 20
),
firsts AS (
  SELECT day, isbn, min(src_order) AS first_line FROM by_user
  GROUP BY day, isbn HAVING count(*) >= 20 QUALIFY day = min(day) OVER (PARTITION BY isbn)
)
SELECT isbn, row_number() OVER (ORDER BY day, first_line) AS book_id, day AS assigned_on FROM firsts
"""

VALIDATE_PREPARED_RATINGS = f"""
UNPIVOT (
  SELECT count(*) AS "rows",
    count(*) FILTER (user_id IS NULL OR book_id IS NULL) AS null_id,
    count(*) FILTER (isfinite(rating) IS NOT TRUE) AS no_rating,
    count(*) FILTER (isfinite(rating) AND (rating < 1 OR rating > 10)) AS off_scale,
    count(*) FILTER (title IS NULL) AS null_title,
    count(*) FILTER (user_id NOT BETWEEN -2147483648 AND 2147483647
                  OR book_id NOT BETWEEN -2147483648 AND 2147483647) AS wide_id,
    count(*) FILTER ({VALID_RATING_FILTER}) AS usable,
    usable - count(DISTINCT (user_id, book_id)) FILTER ({VALID_RATING_FILTER}) AS repeated_pair,
    (SELECT count(book_id) FROM (
      SELECT book_id FROM book_ratings GROUP BY book_id HAVING count(DISTINCT title) > 1
    )) AS title_conflict
  FROM book_ratings
) ON COLUMNS(*) INTO NAME measure VALUE total
"""

MERGE_RATING_EVENTS = f"""
WITH {TRAIN}, {EVENTS},
winners AS (
  SELECT * FROM given
  QUALIFY (rated_at, event_id) = max((rated_at, event_id)) OVER (PARTITION BY user_id, book_id)
)
SELECT user_id, book_id, rating, title, 'kept' AS origin
FROM train ANTI JOIN winners USING (user_id, book_id)
UNION ALL SELECT user_id, book_id, rating, title, 'updated'
FROM winners SEMI JOIN train USING (user_id, book_id)
UNION ALL SELECT user_id, book_id, rating, title, 'inserted'
FROM winners ANTI JOIN train USING (user_id, book_id)
"""
