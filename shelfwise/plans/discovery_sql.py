"""DuckDB reference SQL for the exact queries in :mod:`shelfwise.plans.discovery`."""

from shelfwise.plans.shared_sql import (
    LIKES,
    MATCH_ORDER,
    MATCHES,
    SCORE_RANK,
    RATING_AGGREGATES,
    SEARCHES,
    STATS,
    TITLE_KEY,
)

BOOK_STATS = f"WITH {STATS} SELECT * FROM stats"

POPULAR_BOOKS = f"""
WITH {STATS},
boards AS (
  SELECT 'most_rated' AS board,
    row_number() OVER (ORDER BY rated_by_users DESC, book_id, title)::INT AS pos, *
  FROM stats
  UNION ALL
  SELECT 'highest_rated', row_number() OVER (ORDER BY avg_rating DESC, book_id, title)::INT, *
  FROM stats WHERE rated_by_users >= 20 AND avg_rating IS NOT NULL
)
SELECT *, round(avg_rating::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR AS avg_text
FROM boards WHERE pos <= 10
"""

TITLE_EDITION_STATS = f"""
SELECT {TITLE_KEY} AS title_key,
  count(DISTINCT book_id) AS editions, min(book_id) AS first_book_id, {RATING_AGGREGATES}
FROM book_ratings WHERE book_id IS NOT NULL AND title_key <> '' GROUP BY title_key
"""

SEARCH_TITLES = f"""
WITH {STATS}, {MATCHES}, {LIKES},
fan_likes AS (
  SELECT query_text, book_id AS target_id, user_id, rating
  FROM (SELECT query_text, book_id FROM matches WHERE pos = 1)
  JOIN matches USING (query_text, book_id) JOIN likes USING (book_id, title)
),
also_liked AS (
  SELECT query_text, book_id, title, {RATING_AGGREGATES}
  FROM (SELECT DISTINCT query_text, target_id, user_id FROM fan_likes) JOIN likes USING (user_id)
  WHERE book_id <> target_id AND title IS NOT NULL GROUP BY query_text, book_id, title
),
answers AS (
  SELECT query_text, 'match' AS section, pos, book_id, title, NULL::BIGINT AS user_id,
    rated_by_users AS readers, avg_rating AS rating
  FROM matches
  UNION ALL
  SELECT query_text, 'target', pos, book_id, title, NULL, rated_by_users, avg_rating
  FROM matches WHERE pos = 1
  UNION ALL
  SELECT query_text, 'fan',
    row_number() OVER (PARTITION BY query_text ORDER BY rating DESC, user_id)::INT,
    NULL, NULL, user_id, NULL, rating
  FROM fan_likes
  UNION ALL
  SELECT query_text, 'similar',
    row_number() OVER (PARTITION BY query_text ORDER BY {MATCH_ORDER})::INT,
    book_id, title, NULL, rated_by_users, avg_rating
  FROM also_liked
)
SELECT request_id, answers.* EXCLUDE (query_text)
FROM searches JOIN answers USING (query_text) WHERE pos <= 10
"""

SEARCH_TITLES_LITERAL = f"""
WITH {STATS}, {SEARCHES}
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY {MATCH_ORDER})::INT AS pos,
  stats.*, count(*) OVER (PARTITION BY query_text) AS match_count
FROM (SELECT DISTINCT query_text FROM searches WHERE query_text <> '')
JOIN stats ON contains(lower(title), lower(query_text)) QUALIFY pos <= 10
"""

SEARCH_OUTCOMES = f"""
WITH {STATS}, {MATCHES}
SELECT query_text, requests,
  coalesce(fault, CASE WHEN count(pos) = 0 THEN 'no_match' ELSE 'matched' END) AS outcome,
  count(pos) AS match_count
FROM queries LEFT JOIN matches USING (query_text) GROUP BY query_text, requests, fault
"""

CORRECT_FAILED_SEARCHES = rf"""
WITH {STATS},
failed AS (
  SELECT query_text, requests, regexp_extract_all(lower(query_text), '[\pL\pM\pN]+') AS typed
  FROM ({SEARCH_OUTCOMES}) WHERE outcome = 'no_match'
),
worded AS (SELECT *, regexp_extract_all(lower(title), '[\pL\pM\pN]+') AS words FROM stats),
vocabulary AS (
  SELECT known, count(DISTINCT book_id) AS books
  FROM worded, unnest(words) AS t(known) GROUP BY known
),
-- DuckDB counts edits in bytes, so both words are respelt with one byte for each character.
measured AS (
  SELECT *, array_to_string(list_distinct(split(word || known, '')), '') AS letters,
    array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
    levenshtein(translate(word, letters, bytes), translate(known, letters, bytes)) AS edits
  FROM (SELECT DISTINCT unnest(typed) AS word FROM failed)
  JOIN vocabulary ON abs(length(word) - length(known)) <= 2
),
nearest AS (
  SELECT word, first(known ORDER BY edits, books DESC, known) AS known
  FROM measured WHERE edits <= 2 AND 2 * edits < length(word) GROUP BY word
),
suggested AS (
  SELECT query_text, list(known ORDER BY place) AS wanted
  FROM (FROM failed, unnest(typed) WITH ORDINALITY AS t(word, place)) LEFT JOIN nearest USING (word)
  GROUP BY query_text HAVING count(known) = count(*)
)
SELECT query_text, requests, array_to_string(wanted, ' ') AS suggestion,
  book_id, title, rated_by_users, avg_rating
FROM failed LEFT JOIN suggested USING (query_text) LEFT JOIN worded ON list_has_all(words, wanted)
QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY {MATCH_ORDER}) = 1
"""

TOP_FANS_ALL_BOOKS = f"""
WITH {LIKES}
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY rating DESC, user_id)::INT AS pos,
  user_id, rating, count(DISTINCT user_id) OVER (PARTITION BY book_id) AS fans
FROM likes QUALIFY pos <= 10
"""

SIMILAR_BOOKS_ALL = f"""
WITH {LIKES},
also_liked AS (
  SELECT fans.book_id AS target_id, likes.book_id, title, {RATING_AGGREGATES}
  FROM fans JOIN likes USING (user_id) WHERE likes.book_id <> fans.book_id AND title IS NOT NULL
  GROUP BY fans.book_id, likes.book_id, title
)
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY {MATCH_ORDER})::INT AS pos,
  book_id, title, rated_by_users AS shared_fans, avg_rating
FROM also_liked QUALIFY pos <= 10
"""

CO_LIKE_RECOMMENDATIONS = f"""
WITH {LIKES},
candidates AS (
  SELECT user_id, shared.book_id, sum(shared_fans)::BIGINT AS score, count(*) AS liked_books
  FROM fans JOIN shared ON target_id = fans.book_id
  WHERE place <= 10 GROUP BY user_id, shared.book_id
)
SELECT user_id, {SCORE_RANK}, book_id, score, liked_books
FROM candidates ANTI JOIN book_ratings USING (user_id, book_id) QUALIFY pos <= 10
"""

CO_LIKE_CLUSTERS = f"""
WITH RECURSIVE {LIKES},
near AS MATERIALIZED (SELECT target_id, book_id FROM shared WHERE place <= 10 AND shared_fans >= 2),
links AS MATERIALIZED (FROM near INTERSECT SELECT book_id, target_id FROM near),
reached AS (
  SELECT DISTINCT book_id, book_id AS source FROM fans
  UNION
  SELECT links.book_id, source FROM reached JOIN links ON target_id = reached.book_id
  WHERE source < links.book_id
),
members AS (SELECT book_id, min(source) AS cluster_id FROM reached GROUP BY book_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
  (SELECT count(*) FROM links WHERE target_id = members.book_id)::INT AS links
FROM members
"""
