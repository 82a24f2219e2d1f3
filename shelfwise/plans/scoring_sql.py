"""DuckDB reference queries for :mod:`shelfwise.plans.scoring`."""

from shelfwise.functions.bibliography import EDITION_NOTE_PATTERN
from shelfwise.plans.shared_sql import (
    PARSED_REQUESTS,
    DOT_PRODUCT,
    EVENTS,
    TOP_K_LISTS,
    SCORE_RANK,
    SCORES,
    SERVED,
    STATS,
    TEST,
)

PREDICT_RATINGS = f"""
WITH {TEST}
SELECT user_id, book_id, rating, {DOT_PRODUCT} AS prediction
FROM test JOIN user_factors u USING (user_id) JOIN book_factors b USING (book_id)
"""

EXPORT_RECOMMENDATIONS = f"""
WITH {TOP_K_LISTS}, {STATS}
SELECT user_id, pos, book_id, score, title FROM lists LEFT JOIN titles USING (book_id)
"""

RECOMMEND_FOR_REQUESTED_USERS = f"""
WITH {TOP_K_LISTS}, {PARSED_REQUESTS}
SELECT * FROM lists SEMI JOIN asked USING (user_id)
"""

RECOMMEND_UNSEEN_BOOKS = f"""
WITH {SCORES}, {STATS},
lists AS (
  SELECT user_id, {SCORE_RANK}, book_id, score
  FROM scores ANTI JOIN book_ratings USING (user_id, book_id) QUALIFY pos <= 10
)
SELECT user_id, pos, book_id, score, title FROM lists LEFT JOIN titles USING (book_id)
"""

_VOLUME_PATTERN = r"\b(?:book|vol|volume|part|no)\b\.? ?([0-9]+)"
RECOMMEND_UNREAD_WORKS = rf"""
WITH {SCORES}, {STATS},
parted AS (
  SELECT book_id, strip_accents(lower(upper(title)))
    .regexp_replace('&(\pL)(acute|grave|circ|uml|tilde|cedil|ring|slash);', '\1', 'g')
    .replace('&amp;', ' and ').regexp_replace('&#?\w+;|[''’]', '', 'g').replace('&', ' and ')
    .regexp_replace('[(\[][^()\[\]]*?{_VOLUME_PATTERN}[^()\[\]]*[)\]]', ':vol \1:', 'g')
    .regexp_replace('\([^()]*\)|\[[^\[\]]*\]', ' ', 'g').regexp_replace('{_VOLUME_PATTERN}', 'vol \1', 'g')
    .regexp_split_to_array('[:;]|\s[/\p{{Pd}}]+\s')
    .list_transform(lambda part: trim(regexp_replace(part, '[^\pL\pM\pN]+', ' ', 'g')))
    .list_filter(lambda part, n: part <> ''
      AND (n = 1 OR NOT regexp_matches(part, '{EDITION_NOTE_PATTERN}')))
    .list_transform(lambda part: regexp_replace(part, '^(the|an?) ', '')) AS parts,
    parts[1] AS stem, nullif(array_to_string(parts[2:], ':'), '') AS subtitle
  FROM titles
),
keyed AS (
  SELECT book_id, stem || ':' || coalesce(
    subtitle, CASE WHEN count(DISTINCT subtitle) OVER same = 1 THEN min(subtitle) OVER same END, ''
  ) AS key
  FROM parted WINDOW same AS (PARTITION BY stem)
),
works AS (
  SELECT book_id, title, rated_by_users, features IS NOT NULL AS known,
    coalesce('title ' || key, 'id ' || book_id) AS work
  FROM titles JOIN keyed USING (book_id) FULL JOIN book_factors USING (book_id)
),
mains AS (
  SELECT * FROM works WHERE known
  QUALIFY row_number() OVER (PARTITION BY work ORDER BY rated_by_users DESC, book_id) = 1
)
SELECT user_id, {SCORE_RANK}, book_id, score, title
FROM scores JOIN mains USING (book_id)
ANTI JOIN (SELECT user_id, work FROM book_ratings JOIN works USING (book_id)) USING (user_id, work)
QUALIFY pos <= 10
"""

BOOK_AUDIENCES = f"""
WITH {SCORES}
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, user_id)::INT AS pos,
  user_id, score
FROM scores ANTI JOIN book_ratings USING (user_id, book_id) QUALIFY pos <= 10
"""

SIMILAR_BOOKS_BY_FACTORS = """
WITH books AS (
  SELECT book_id, features::DOUBLE[] AS vector FROM book_factors WHERE list_max(features) > 0
),
pairs AS (
  SELECT a.book_id AS target_id, b.book_id,
    round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity
  FROM books a JOIN books b ON a.book_id <> b.book_id
)
SELECT target_id,
  row_number() OVER (PARTITION BY target_id ORDER BY similarity DESC, book_id)::INT AS pos,
  book_id, similarity
FROM pairs QUALIFY pos <= 10
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {SCORES}, {SERVED}, {EVENTS},
refreshed AS (SELECT user_id FROM user_factors SEMI JOIN given USING (user_id))
SELECT user_id, {SCORE_RANK}, book_id, score, true AS refreshed
FROM scores SEMI JOIN refreshed USING (user_id) ANTI JOIN given USING (user_id, book_id)
QUALIFY pos <= 10
UNION ALL
SELECT user_id, pos, book_id, score::DOUBLE, false FROM served ANTI JOIN refreshed USING (user_id)
"""

RECOMMENDATION_CHURN = f"""
WITH {TOP_K_LISTS}, {SERVED}
SELECT user_id,
  (count(*) FILTER (served.pos > 0 AND lists.pos > 0))::INT AS kept,
  (count(*) FILTER (served.pos IS NULL))::INT AS added,
  (count(*) FILTER (lists.pos IS NULL))::INT AS dropped,
  min(book_id) FILTER (served.pos = 1) AS old_first,
  min(book_id) FILTER (lists.pos = 1) AS new_first
FROM served FULL JOIN lists USING (user_id, book_id) GROUP BY user_id
"""
