"""DuckDB reference queries for :mod:`shelfwise.plans.serving`."""

from shelfwise.plans.shared_sql import PARSED_REQUESTS, LIKES, SERVED, STATS

_ENRICHED = f"""
{SERVED}, {STATS},
enriched AS (
  SELECT served.*, coalesce(rated_by_users, 0) AS rated_by_users,
    count(*) OVER (PARTITION BY user_id)::INT AS list_length
  FROM served LEFT JOIN titles USING (book_id)
)"""

BUILD_SERVING_TABLES = f"""
WITH {_ENRICHED}
SELECT user_id, book_id, score, title, rated_by_users FROM enriched
"""

USER_RECOMMENDATIONS = f"""
WITH {_ENRICHED}, {PARSED_REQUESTS}
SELECT request_id, pos, user_id, book_id, title, rated_by_users, score,
  CASE WHEN score >= 8 THEN 'green' WHEN score >= 6 THEN 'yellow' ELSE 'red' END AS band,
  printf('%.3f', round(score::DOUBLE, 3)) AS score_text, list_length
FROM asked JOIN enriched USING (user_id)
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {SERVED}, {STATS}, {PARSED_REQUESTS},
users AS (SELECT DISTINCT user_id FROM asked WHERE user_id IS NOT NULL),
board AS (
  SELECT *, row_number() OVER (ORDER BY rated_by_users DESC, book_id, title)::INT AS pos
  FROM stats QUALIFY pos <= 10
)
SELECT user_id, pos, book_id, title, score, 'personal' AS origin
FROM users JOIN served USING (user_id)
UNION ALL SELECT user_id, pos, book_id, title, NULL, 'popular' FROM users, board
WHERE user_id NOT IN (SELECT user_id FROM served)
"""

DEDUPE_RECOMMENDATIONS = f"""
WITH {SERVED}
SELECT user_id, book_id, pos, score, title, copies FROM served
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SERVED},
rated AS (
  SELECT book_id, count(DISTINCT user_id) AS raters FROM book_ratings
  WHERE book_id IS NOT NULL GROUP BY book_id
)
SELECT book_id, count(user_id) AS recommended_to, count(*) FILTER (score >= 8) AS green,
  count(*) FILTER (score >= 6 AND score < 8) AS yellow, count(*) FILTER (score < 6) AS red,
  count(*) FILTER (pos = 1) AS first_places, coalesce(any_value(raters), 0) AS raters
FROM served FULL JOIN rated USING (book_id) GROUP BY book_id
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {SERVED}, {LIKES},
reasons AS (
  SELECT served.user_id, served.book_id, fans.book_id AS because_id, shared_fans
  FROM served JOIN fans USING (user_id)
  JOIN shared ON shared.target_id = served.book_id AND shared.book_id = fans.book_id
  QUALIFY place = min(place) OVER (PARTITION BY served.user_id, served.book_id)
)
SELECT user_id, book_id, because_id, coalesce(shared_fans, 0) AS shared_fans
FROM served LEFT JOIN reasons USING (user_id, book_id)
"""
