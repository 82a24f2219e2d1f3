"""Schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

RAW_RATINGS = (
    "src_order bigint, user_id string, isbn string, rating string, received_on date"
)
RAW_BOOKS = "isbn string, title string, author string, pub_year string, publisher string, image_url string"
BOOK_RATINGS = "user_id bigint, book_id bigint, rating float, title string"
HOLDOUT_RATINGS = "user_id bigint, book_id bigint, rating float"
RATING_EVENTS = f"event_id bigint, rated_at timestamp_ntz, {BOOK_RATINGS}"
USER_FACTORS = "user_id bigint, features array<float>"
BOOK_FACTORS = "book_id bigint, features array<float>"
EXPORTED_RECS = "book_id bigint, user_id bigint, score float, title string"
USER_REQUESTS = "request_id bigint, requested_at timestamp_ntz, user_text string"
SEARCH_REQUESTS = "request_id bigint, requested_at timestamp_ntz, query_text string"

TABLES = {
    "raw_ratings": RAW_RATINGS,
    "raw_books": RAW_BOOKS,
    "book_ratings": BOOK_RATINGS,
    "holdout_ratings": HOLDOUT_RATINGS,
    "rating_events": RATING_EVENTS,
    "user_factors": USER_FACTORS,
    "book_factors": BOOK_FACTORS,
    "exported_recs": EXPORTED_RECS,
    "user_requests": USER_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}
