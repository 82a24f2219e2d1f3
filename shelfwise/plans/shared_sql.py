"""CTEs and SQL expressions shared by the reference queries.

The queries define expected results and favor clarity over performance. They run in DuckDB, with
each table in the data directory registered as a view of the same name.
"""

from shelfwise.functions.parsing import MISSING_MARKERS

MISSING = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
TITLE_KEY = (
    f"trim(regexp_replace(lower(title), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
)

TYPED_LINES = rf"""
parsed AS (
  SELECT src_order, received_on,
    CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *')
         THEN try_cast(user_id AS BIGINT) END AS user_id,
    CASE WHEN isbn NOT IN {MISSING} THEN isbn END AS isbn,
    CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(rating AS FLOAT)) THEN try_cast(rating AS FLOAT) END AS rating,
    (user_id NOT IN {MISSING} AND isbn NOT IN {MISSING} AND rating NOT IN {MISSING}) AS complete
  FROM raw_ratings
),
typed AS (
  SELECT * EXCLUDE (complete),
    CASE WHEN complete IS NOT TRUE THEN 'incomplete' WHEN user_id IS NULL THEN 'bad_user'
         WHEN rating IS NULL THEN 'bad_rating' WHEN rating = 0 THEN 'implicit'
         ELSE 'clean' END AS status
  FROM parsed
),
clean AS (SELECT * FROM typed WHERE status = 'clean'),
active AS (SELECT * FROM clean QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
popular AS (SELECT * FROM active QUALIFY count(*) OVER (PARTITION BY isbn) >= 20),
ids AS (
  SELECT isbn, row_number() OVER (ORDER BY min(src_order)) AS book_id,
    min(src_order) AS first_src_order, count(*) AS ratings
  FROM popular GROUP BY isbn
),
catalog AS (
  SELECT isbn, min(title) AS title, count(*) AS catalog_rows,
    count(DISTINCT title) AS distinct_titles
  FROM raw_books WHERE isbn NOT IN {MISSING} AND title NOT IN {MISSING} GROUP BY isbn
)"""

VALID_RATING_FILTER = "user_id IS NOT NULL AND book_id IS NOT NULL AND isfinite(rating)"
TRAIN = f"train AS (SELECT * FROM book_ratings WHERE {VALID_RATING_FILTER})"
TEST = f"test AS (SELECT * FROM holdout_ratings WHERE {VALID_RATING_FILTER})"
EVENTS = f"given AS (SELECT DISTINCT * FROM rating_events WHERE {VALID_RATING_FILTER} AND rating <> 0)"

RATING_AGGREGATES = """count(DISTINCT user_id) AS rated_by_users,
    avg(rating) FILTER (isfinite(rating)) AS avg_rating"""
STATS = f"""
stats AS (
  SELECT book_id, title, {RATING_AGGREGATES}
  FROM book_ratings WHERE book_id IS NOT NULL AND title IS NOT NULL GROUP BY book_id, title
),
titles AS (SELECT * FROM stats QUALIFY title = min(title) OVER (PARTITION BY book_id))"""

SERVED = """
served AS (
  SELECT user_id, book_id, max(score) AS score, min(title) AS title, count(*) AS copies,
    row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, book_id)::INT AS pos
  FROM exported_recs GROUP BY user_id, book_id
)"""

PARSED_REQUESTS = f"""
asked AS (
  SELECT DISTINCT request_id, requested_at,
    try_cast(regexp_extract(user_text, '^{WHITESPACE_PATTERN}*([0-9]+){WHITESPACE_PATTERN}*$', 1) AS BIGINT) AS user_id
  FROM user_requests
)"""

SEARCHES = f"""
searches AS (
  SELECT DISTINCT request_id,
    regexp_replace(coalesce(query_text, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS query_text
  FROM search_requests
)"""
MATCH_ORDER = "rated_by_users DESC, avg_rating DESC NULLS LAST, book_id, title"

# DuckDB and Java regexes behave the same for common patterns, but DuckDB lacks lookaround.
MATCHES = f"""
{SEARCHES},
queries AS MATERIALIZED (
  SELECT query_text, count(*) AS requests,
    CASE WHEN query_text = '' THEN 'blank'
         WHEN try(regexp_matches('', query_text)) IS NULL THEN 'invalid' END AS fault
  FROM searches GROUP BY query_text
),
sound AS MATERIALIZED (SELECT query_text FROM queries WHERE fault IS NULL),
matches AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY {MATCH_ORDER})::INT AS pos
  FROM sound JOIN stats ON CASE
    WHEN regexp_full_match(query_text, '[A-Za-z ]*') THEN contains(lower(title), lower(query_text))
    ELSE regexp_matches(title, query_text, 'i') END
)"""

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[])"
SCORES = f"""
scores AS NOT MATERIALIZED (
  SELECT user_id, book_id, {DOT_PRODUCT} AS score FROM user_factors u, book_factors b
)"""
SCORE_RANK = (
    "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS pos"
)
TOP_K_LISTS = f"{SCORES}, lists AS (SELECT user_id, {SCORE_RANK}, book_id, score FROM scores QUALIFY pos <= 10)"

LIKES = f"""
likes AS (SELECT * FROM book_ratings WHERE {VALID_RATING_FILTER} AND rating >= 8),
fans AS (SELECT DISTINCT user_id, book_id FROM likes),
shared AS (
  SELECT a.book_id AS target_id, b.book_id, count(*) AS shared_fans,
    row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id) AS place
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.book_id <> b.book_id
  GROUP BY a.book_id, b.book_id
)"""

ERROR_METRICS = "sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae"
