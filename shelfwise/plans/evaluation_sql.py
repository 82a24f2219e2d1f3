"""DuckDB reference SQL for the queries in :mod:`shelfwise.plans.evaluation`."""

from shelfwise.plans.shared_sql import (
    DOT_PRODUCT,
    ERROR_METRICS,
    SCORE_RANK,
    SCORES,
    TEST,
    TRAIN,
    VALID_RATING_FILTER,
)

_SCORED = f"""
{TEST},
scored AS (
  SELECT user_id, book_id, rating, {DOT_PRODUCT} AS prediction
  FROM test JOIN user_factors u USING (user_id) JOIN book_factors b USING (book_id)
)"""

_MODEL_LISTS = f"{SCORES}, lists AS (SELECT user_id, book_id, {SCORE_RANK} FROM scores QUALIFY pos <= 20)"

_PER_USER_METRICS = """
grid AS (FROM unnest([5, 10, 20]) a(k), unnest([4, 8]) b(min_rating)),
truth AS (
  SELECT DISTINCT k, min_rating, user_id, book_id FROM grid JOIN test ON rating >= min_rating
  WHERE user_id IN (SELECT user_id FROM lists)
),
placed AS (
  SELECT k, min_rating, truth.user_id, pos,
    row_number() OVER (PARTITION BY k, min_rating, truth.user_id ORDER BY pos NULLS LAST) AS nth
  FROM truth LEFT JOIN lists
    ON lists.user_id = truth.user_id AND lists.book_id = truth.book_id AND pos <= k
),
per_user AS (
  SELECT k, min_rating, user_id, count(*) AS relevant_books, count(pos)::INT AS hits,
    count(pos) / k AS precision, count(pos) / count(*) AS recall,
    coalesce(sum(nth / pos), 0) / count(*) AS avg_precision,
    coalesce(sum(1 / log2(pos + 1)), 0) / sum(1 / log2(nth + 1)) FILTER (nth <= k) AS ndcg
  FROM placed GROUP BY k, min_rating, user_id
)"""

_MEAN_METRICS_AT_10 = """
SELECT count(*) AS evaluated_users, avg(precision) AS precision_at_10, avg(recall) AS recall_at_10,
  avg(avg_precision) AS mean_avg_precision, avg(ndcg) AS ndcg_at_10
FROM per_user WHERE k = 10 AND min_rating = 4 HAVING count(*) > 0
"""

EVALUATE_REGRESSION = f"""
WITH {_SCORED}
SELECT (SELECT count(*) FROM test) AS test_rows, count(*) AS scored_rows, {ERROR_METRICS} FROM scored
"""

EVALUATE_RANKING = (
    f"WITH {TEST}, {_MODEL_LISTS}, {_PER_USER_METRICS} {_MEAN_METRICS_AT_10}"
)

EVALUATE_UNSEEN_RANKING = f"""
WITH {TRAIN}, {SCORES},
test AS (SELECT * FROM holdout_ratings ANTI JOIN train USING (user_id, book_id) WHERE {VALID_RATING_FILTER}),
lists AS (
  SELECT user_id, book_id, {SCORE_RANK}
  FROM scores ANTI JOIN train USING (user_id, book_id) QUALIFY pos <= 10
),
{_PER_USER_METRICS} {_MEAN_METRICS_AT_10}
"""

RANKING_METRICS_PER_USER = f"""
WITH {TEST}, {_MODEL_LISTS}, {_PER_USER_METRICS}
SELECT user_id, relevant_books, hits, precision AS precision_at_10, recall AS recall_at_10,
  avg_precision, ndcg AS ndcg_at_10
FROM per_user WHERE k = 10 AND min_rating = 4
"""

RANKING_METRICS_GRID = f"""
WITH {TEST}, {_MODEL_LISTS}, {_PER_USER_METRICS}
SELECT k, min_rating, count(*) AS evaluated_users, avg(precision) AS precision_at_k,
  avg(recall) AS recall_at_k, avg(avg_precision) AS mean_avg_precision, avg(ndcg) AS ndcg_at_k
FROM per_user GROUP BY k, min_rating
"""

ERRORS_BY_USER_ACTIVITY = f"""
WITH {_SCORED}, {TRAIN},
levels AS (
  SELECT user_id, max(1::BIGINT << exponent) AS level
  FROM (SELECT user_id, count(*) AS ratings FROM train GROUP BY user_id)
  JOIN range(62) r(exponent) ON 1::BIGINT << exponent <= ratings GROUP BY user_id
)
SELECT coalesce(level, 0) AS activity, count(*) AS scored_rows, count(DISTINCT user_id) AS users,
  {ERROR_METRICS}
FROM scored LEFT JOIN levels USING (user_id) GROUP BY activity
"""

SCORE_BAND_CALIBRATION = f"""
WITH {_SCORED}
SELECT CASE WHEN prediction >= 8 THEN 'green' WHEN prediction >= 6 THEN 'yellow'
            ELSE 'red' END AS band,
  count(*) AS scored_rows, avg(prediction) AS avg_prediction, avg(rating) AS avg_rating,
  count(*) FILTER (rating >= 8) / count(*) AS liked_share
FROM scored GROUP BY band
"""

COLD_START_REPORT = f"""
WITH {TEST},
cases AS (FROM unnest([false, true]) a(user_known), unnest([false, true]) b(book_known)),
flagged AS (
  SELECT *, user_id IN (SELECT user_id FROM user_factors) AS user_known,
    book_id IN (SELECT book_id FROM book_factors) AS book_known
  FROM test
)
SELECT user_known, book_known, count(user_id) AS test_rows, count(DISTINCT user_id) AS users,
  count(DISTINCT book_id) AS books, avg(rating) AS avg_rating
FROM cases LEFT JOIN flagged USING (user_known, book_known) GROUP BY user_known, book_known
"""

MEAN_BASELINE_ERRORS = f"""
WITH {_SCORED}, {TRAIN},
predictors AS (FROM unnest(['model', 'global_mean', 'user_mean', 'book_mean']) p(predictor)),
guesses AS (
  SELECT predictor, rating, coalesce(
    CASE predictor WHEN 'model' THEN prediction WHEN 'user_mean' THEN user_mean
                   WHEN 'book_mean' THEN book_mean END,
    (SELECT avg(rating) FROM train)) AS prediction
  FROM predictors, scored
  LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id) USING (user_id)
  LEFT JOIN (SELECT book_id, avg(rating) AS book_mean FROM train GROUP BY book_id) USING (book_id)
)
SELECT predictor, count(rating) AS scored_rows, {ERROR_METRICS}
FROM predictors LEFT JOIN guesses USING (predictor) GROUP BY predictor
"""

POPULARITY_BASELINE_RANKING = f"""
WITH {TEST}, {TRAIN},
board AS (
  SELECT book_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, book_id) AS pos
  FROM train GROUP BY book_id QUALIFY pos <= 10
),
lists AS (SELECT * FROM (SELECT DISTINCT user_id FROM test), board),
{_PER_USER_METRICS} {_MEAN_METRICS_AT_10}
"""
