"""DuckDB reference queries for :mod:`shelfwise.plans.training`, excluding model fitting."""

from shelfwise.plans.shared_sql import TRAIN

SPLIT_RATINGS_BY_PAIR = f"""
WITH {TRAIN}
SELECT user_id, book_id, rating,
  (('0x' || md5('42:' || user_id || ':' || book_id)[:8])::BIGINT % 100)::INT AS bucket,
  CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM train
"""

PERSIST_MODEL = """
SELECT side, id, generate_subscripts(features, 1)::INT AS dim, unnest(features) AS weight
FROM (
  SELECT 'user' AS side, user_id AS id, features FROM user_factors
  UNION ALL SELECT 'book', book_id, features FROM book_factors
)
"""
