"""DuckDB reference queries for the final output of :mod:`shelfwise.plans.streams`."""

from shelfwise.plans.shared_sql import (
    PARSED_REQUESTS,
    DOT_PRODUCT,
    ERROR_METRICS,
    EVENTS,
    MATCHES,
    RATING_AGGREGATES,
    SERVED,
    STATS,
    TYPED_LINES,
)

STREAM_INGEST_RAW_RATINGS = f"""
WITH {TYPED_LINES}
SELECT src_order, user_id, isbn, rating, received_on FROM clean
"""

STREAM_PREPARE_RATINGS = f"""
WITH {TYPED_LINES}
SELECT src_order, user_id, isbn, rating, title FROM popular JOIN catalog USING (isbn)
"""

STREAM_BOOK_STATS = f"""
WITH {EVENTS}
SELECT book_id, title, {RATING_AGGREGATES} FROM (FROM book_ratings UNION ALL BY NAME FROM given)
WHERE book_id IS NOT NULL AND title IS NOT NULL GROUP BY book_id, title
"""

STREAM_DAILY_POPULAR_BOOKS = f"""
WITH {EVENTS},
days AS (SELECT rated_at::DATE AS rated_on, book_id, {RATING_AGGREGATES} FROM given GROUP BY ALL)
SELECT rated_on,
  row_number() OVER (PARTITION BY rated_on ORDER BY rated_by_users DESC, book_id)::INT AS pos,
  book_id, rated_by_users, avg_rating
FROM days QUALIFY pos <= 10
"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, book_id, event_id, rating, count(*) OVER (PARTITION BY user_id, book_id) AS versions
FROM given
QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY rated_at DESC, event_id DESC) = 1
"""

STREAM_MODEL_ERROR = f"""
WITH {EVENTS},
predicted AS (
  SELECT rated_at::DATE AS rated_on, rating, {DOT_PRODUCT} AS prediction
  FROM given LEFT JOIN user_factors u USING (user_id) LEFT JOIN book_factors b USING (book_id)
)
SELECT rated_on, count(*) AS usable_events, count(prediction) AS scored_events, {ERROR_METRICS}
FROM predicted GROUP BY rated_on
"""

STREAM_USER_REQUESTS = f"""
WITH {PARSED_REQUESTS}, {SERVED}
SELECT request_id,
  CASE WHEN user_id IS NULL THEN 'invalid' WHEN count(pos) = 0 THEN 'unknown_user'
       ELSE 'served' END AS outcome,
  user_id, string_agg(book_id, ',' ORDER BY pos) AS book_ids, count(pos)::INT AS list_length
FROM asked LEFT JOIN served USING (user_id) GROUP BY request_id, user_id
"""

STREAM_SEARCH_TARGETS = f"""
WITH {STATS}, {MATCHES}
SELECT request_id,
  coalesce(fault, CASE WHEN book_id IS NULL THEN 'no_match' ELSE 'matched' END) AS outcome,
  book_id, title
FROM searches JOIN queries USING (query_text)
LEFT JOIN (FROM matches WHERE pos = 1) USING (query_text)
"""

STREAM_RECOMMENDATION_UPTAKE = f"""
WITH {PARSED_REQUESTS}, {EVENTS}
SELECT request_id, event_id, user_id, book_id, rating, rating >= 8 AS liked
FROM asked JOIN given USING (user_id) SEMI JOIN exported_recs USING (user_id, book_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
"""

STREAM_DELIVERY_AUDIT = f"""
WITH {TYPED_LINES},
dated AS (
  SELECT *, received_on = min(received_on) OVER (PARTITION BY status, user_id) AS new_user,
    received_on = min(received_on) OVER (PARTITION BY status, isbn) AS new_isbn,
    received_on > min(received_on) OVER (PARTITION BY status, user_id, isbn) AS resent
  FROM typed
),
gaps AS (
  SELECT day, abs(avg((rating <= x)::INT) FILTER (received_on = day)
                - avg((rating <= x)::INT) FILTER (received_on < day)) AS gap
  FROM clean, (SELECT DISTINCT received_on AS day FROM clean),
    (SELECT DISTINCT rating AS x FROM clean)
  GROUP BY day, x
)
SELECT received_on,
  count(*) FILTER (status = 'clean') AS clean_rows,
  count(*) FILTER (status = 'implicit') AS implicit_rows,
  count(*) FILTER (status NOT IN ('clean', 'implicit')) AS rejected_rows,
  count(DISTINCT user_id) FILTER (status = 'clean' AND new_user) AS new_users,
  count(DISTINCT isbn) FILTER (status = 'clean' AND new_isbn) AS new_isbns,
  count(*) FILTER (status = 'clean' AND resent) AS resent_rows,
  (SELECT max(gap) FROM gaps WHERE day = received_on) AS drift
FROM dated GROUP BY received_on
"""
