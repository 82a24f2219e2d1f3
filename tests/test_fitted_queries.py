"""Queries that fit, sample or estimate, checked against brute force or by held-out accuracy.

Each query test must be named ``test_<query name>`` to receive that query's output as ``result``.
"""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pytest
import regex

from shelfwise.plans import named_queries, preparation_sql
from shelfwise.plans.shared_sql import (
    EVENTS,
    LIKES,
    TOP_K_LISTS,
    MISSING,
    TEST,
    TRAIN,
    TYPED_LINES,
)
from tests.brute_force import solve_nonnegative_ridge
from tests.support import query_results, run_sql
from tests.test_exact_queries import SQL_STATEMENTS

PAIR = ["user_id", "book_id"]


def get_query_name(item):
    return item.originalname.removeprefix("test_")


@pytest.fixture(scope="module")
def results(request, spark, folders):
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (get_query_name(i), i.callspec.params["folder"])
        for i in items
        if "result" in i.fixturenames
    ]
    with query_results(spark, folders, cases) as futures:
        yield futures


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.param


@pytest.fixture
def learnable(folder):
    """Whether the ratings reflect user preferences. Those in the ``awkward`` dataset are noise."""
    return folder == "small"


@pytest.fixture
def result(request, results, folder):
    return results[get_query_name(request.node), folder].result().to_pandas()


@pytest.fixture
def sql(folders, folder):
    return lambda statement: run_sql(folders[folder], statement).to_pandas()


@pytest.fixture
def usable(sql):
    return with_bucket(
        sql(f"WITH {TRAIN} SELECT user_id, book_id, rating::DOUBLE rating FROM train")
    )


def with_bucket(ratings, item_col="book_id"):
    keys = (
        f"42:{user}:{book}" for user, book in zip(ratings.user_id, ratings[item_col])
    )
    return ratings.assign(
        bucket=[int(hashlib.md5(k.encode()).hexdigest()[:8], 16) % 100 for k in keys]
    )


def to_multiset(df, *columns):
    return Counter(df[list(columns)].itertuples(index=False, name=None))


def vectors(df, key):
    return {
        id_: np.array(features, float) for id_, features in zip(df[key], df.features)
    }


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def filter_scorable(test, train):
    return test[test.user_id.isin(train.user_id) & test.book_id.isin(train.book_id)]


def assert_ranked(rankings, owner, item_col, score):
    for _, entries in rankings.sort_values("pos").groupby(owner):
        assert entries.pos.tolist() == list(range(1, len(entries) + 1))
        assert entries[item_col].is_unique
        assert entries[score].is_monotonic_decreasing
    assert np.isfinite(rankings[score]).all()


def assert_trained_recommendations(recs, ratings, learnable):
    train = ratings[ratings.bucket < 80]
    assert_ranked(recs, "user_id", "book_id", "score")
    assert Counter(recs.user_id) == dict.fromkeys(
        train.user_id, min(10, train.book_id.nunique())
    )
    assert recs.book_id.isin(train.book_id).all() and (recs.score >= 0).all()
    if learnable:
        assert ratings.merge(recs, on=PAIR).rating.mean() > ratings.rating.mean()


def test_every_query_has_reference_sql_or_dedicated_test():
    assert {name for name in named_queries() if f"test_{name}" not in globals()} == set(
        SQL_STATEMENTS
    )


def test_queries_handle_empty_tables(spark, folders):
    names = (
        set(named_queries()) - set(SQL_STATEMENTS) - {"raw_files_to_recommendations"}
    )
    with query_results(spark, folders, [(name, "empty") for name in names]) as futures:
        row_counts = {
            name: len(future.result()) for (name, _), future in futures.items()
        }
    report_row_counts = {
        "train_and_evaluate": 1,
        "tune_factor_model": 6,
        "retrain_and_promote": 2,
    }
    assert row_counts == dict.fromkeys(names, 0) | report_row_counts


def test_split_ratings_random(result, usable):
    assert to_multiset(result, *PAIR, "rating") == to_multiset(usable, *PAIR, "rating")
    assert (
        abs((result.side == "train").sum() - 0.8 * len(usable))
        <= 2 * len(usable) ** 0.5
    )


def test_train_and_evaluate(result, usable, learnable):
    [metrics] = result.itertuples()
    train = usable[usable.bucket < 80]
    test = usable[usable.bucket >= 80]
    assert (metrics.train_rows, metrics.test_rows) == (len(train), len(test))
    assert metrics.scored_rows == len(filter_scorable(test, train))
    assert metrics.evaluated_users == len(
        set(test[test.rating >= 4].user_id) & set(train.user_id)
    )
    assert 0 < metrics.mae <= metrics.rmse and 0 < metrics.ndcg_at_10 <= 1
    if learnable:
        assert metrics.rmse <= 0.7 * rms(
            filter_scorable(test, train).rating - train.rating.mean()
        )


def test_train_and_recommend(result, usable, sql, learnable):
    assert_trained_recommendations(result, usable, learnable)
    titles = sql(
        "SELECT book_id, min(title) AS title FROM book_ratings WHERE book_id NOT NULL GROUP BY 1"
    )
    assert set(to_multiset(result, "book_id", "title")) <= set(
        to_multiset(titles, "book_id", "title")
    )


def test_raw_files_to_recommendations(result, sql, learnable):
    prepared = with_bucket(sql(preparation_sql.PREPARE_RATINGS))
    assert_trained_recommendations(result, prepared, learnable)
    raters = prepared.groupby(["book_id", "title"]).user_id.nunique()
    assert all(
        raters[row.book_id, row.title] == row.rated_by_users
        for row in result.itertuples()
    )


def test_fit_factor_model(result, usable, learnable):
    users, books = (result[result.side == side] for side in ("user", "book"))
    assert dict(zip(users.id, users.ratings)) == Counter(usable.user_id)
    assert dict(zip(books.id, books.ratings)) == Counter(usable.book_id)
    assert (
        np.stack(result.features).shape[1] == 20
        and np.stack(result.features).min() >= 0
    )
    users, books, errors = vectors(users, "id"), vectors(books, "id"), []
    for user, rated in usable.groupby("user_id"):
        factors, ratings = (
            np.array([books[book] for book in rated.book_id]),
            rated.rating.to_numpy(),
        )
        errors.extend(factors @ users[user] - ratings)
        actual_loss, optimal_loss = (
            np.mean((factors @ x - ratings) ** 2) + 0.1 * x @ x
            for x in (users[user], solve_nonnegative_ridge(factors, ratings))
        )
        assert actual_loss <= optimal_loss * 1.001
    if learnable:
        assert rms(errors) <= 0.5 * usable.rating.std()


def test_tune_factor_model(result, usable, learnable):
    train = usable[usable.bucket < 70]
    test = usable[usable.bucket >= 80]
    assert set(to_multiset(result, "factors", "reg")) == set(
        itertools.product([10, 20], [0.05, 0.1, 0.2])
    )
    assert set(result.validation_rows) == {
        len(filter_scorable(usable[usable.bucket // 10 == 7], train))
    }
    assert set(result.test_rows) == {len(filter_scorable(test, train))}
    [best] = result[result.chosen].itertuples()
    assert best.validation_rmse == result.validation_rmse.min()
    assert result[~result.chosen].test_rmse.isna().all()
    if learnable:
        assert best.test_rmse <= 0.7 * rms(
            filter_scorable(test, train).rating - train.rating.mean()
        )


def test_cross_validated_predictions(result, usable, learnable):
    usable = usable.assign(fold=usable.bucket // 20)
    assert to_multiset(result, *PAIR, "rating", "fold") == to_multiset(
        usable, *PAIR, "rating", "fold"
    )
    for fold, held_out in result.groupby("fold"):
        expected = filter_scorable(held_out, usable[usable.fold != fold])
        assert held_out[held_out.scored].index.equals(expected.index)
    scored = result[result.scored]
    assert (scored.prediction >= 0).all() and result[
        ~result.scored
    ].prediction.isna().all()
    if learnable:
        # The lower bound detects data leakage: training on these rows would roughly halve the RMSE.
        assert (
            0.4 <= rms(scored.prediction - scored.rating) / scored.rating.std() <= 0.7
        )


def test_implicit_feedback_recommendations(result, sql, learnable):
    pairs = sql(f"""WITH {TYPED_LINES}, by_user AS (
          FROM typed WHERE status IN ('clean', 'implicit')
          QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
        SELECT DISTINCT user_id, isbn FROM by_user
        QUALIFY count(*) OVER (PARTITION BY isbn) >= 20""")
    pairs = with_bucket(pairs, "isbn")
    train = pairs[pairs.bucket < 80]
    test = set(to_multiset(pairs[pairs.bucket >= 80], "user_id", "isbn"))
    assert_ranked(result, "user_id", "isbn", "score")
    assert set(result.user_id) <= set(train.user_id)
    by_popularity = train.isbn.value_counts().index
    recs = result.groupby("user_id").isbn.agg(set)
    hits = Counter()
    for user, seen in train.groupby("user_id").isbn.agg(set).items():
        eligible = [isbn for isbn in by_popularity if isbn not in seen]
        user_recs = recs.get(user, set())
        assert user_recs <= set(eligible) and len(user_recs) == min(10, len(eligible))
        hits["ours"] += sum((user, isbn) in test for isbn in user_recs)
        hits["popular"] += sum((user, isbn) in test for isbn in eligible[:10])
        hits["random"] += sum(
            len(user_recs) / len(eligible) for isbn in eligible if (user, isbn) in test
        )
    if learnable:
        assert (
            hits["ours"] > 2 * hits["random"] and hits["ours"] >= 0.6 * hits["popular"]
        ), hits


def test_fit_bias_baseline(result, usable):
    index = {key: i for i, key in enumerate(zip(result.side, result.id))}
    normal_matrix = np.zeros((len(index), len(index)))
    rhs = np.zeros(len(index))
    mean = usable.rating.mean()
    for row in usable.itertuples():
        bias_indices = [index["user", row.user_id], index["book", row.book_id]]
        normal_matrix[np.ix_(bias_indices, bias_indices)] += [[1.1, 1], [1, 1.1]]
        rhs[bias_indices] += row.rating - mean
    np.testing.assert_allclose(result.ratings, normal_matrix.diagonal() / 1.1)
    np.testing.assert_allclose(
        result.adjusted_mean, mean + np.linalg.solve(normal_matrix, rhs), rtol=1e-8
    )


def assert_folded_in(result, sql, side, other):
    key, other_key = f"{side}_id", f"{other}_id"
    other_factors = vectors(sql(f"FROM {other}_factors"), other_key)
    events = sql(
        f"WITH {EVENTS} FROM given ANTI JOIN {side}_factors USING ({key}) "
        f"SEMI JOIN {other}_factors USING ({other_key})"
    )
    assert len(events) and dict(zip(result[key], result.ratings)) == Counter(
        events[key]
    )
    for id_, _, loss, features in result.itertuples(index=False):
        rated = events[events[key] == id_]
        factors = np.array([other_factors[other_id] for other_id in rated[other_key]])
        ratings = rated.rating.to_numpy(float)
        coef = solve_nonnegative_ridge(factors, ratings)
        np.testing.assert_allclose(features, coef, atol=1e-6)
        assert loss == pytest.approx(
            np.mean((factors @ coef - ratings) ** 2) + 0.1 * coef @ coef
        )


def test_fold_in_users(result, sql):
    assert_folded_in(result, sql, "user", "book")


def test_fold_in_books(result, sql):
    assert_folded_in(result, sql, "book", "user")


def test_refit_from_stored_model(result, usable, sql):
    model = {"book_id": vectors(sql("FROM book_factors"), "book_id")}
    train = usable[usable.book_id.isin(model["book_id"])]
    ratings = train.rating.to_numpy()
    result = result.sort_values("round_no")
    assert result.round_no.tolist() == list(range(1, 11)) and set(
        result.train_rows
    ) == {len(train)}
    assert result.loss.is_monotonic_decreasing

    def gather_factors(side):
        return np.array([model[side][id_] for id_ in train[side]])

    for metrics in result.itertuples():
        for side, other in (PAIR, PAIR[::-1]):
            factors, groups = gather_factors(other), train.groupby(side).indices
            model[side] = {
                id_: solve_nonnegative_ridge(factors[idx], ratings[idx])
                for id_, idx in groups.items()
            }
        users, books = map(gather_factors, PAIR)
        rmse = rms((users * books).sum(axis=1) - ratings)
        assert metrics.rmse == pytest.approx(rmse, rel=1e-9)
        penalty = 0.1 * (users**2 + books**2).sum(axis=1).mean()
        assert metrics.loss == pytest.approx(rmse**2 + penalty, rel=1e-9)


def test_reader_segments(result, sql):
    users = sql("FROM user_factors").merge(
        result, on="user_id", how="outer", validate="1:1"
    )
    points = np.stack(users.features).astype(float)
    segment = users.segment.to_numpy() - 1
    assert users.groupby("segment").user_id.min().sort_values().index.tolist() == list(
        range(1, 9)
    )
    assert users.groupby(users.features.map(tuple)).segment.nunique().max() == 1

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        users.distance,
        compute_distances(segment)[range(len(users)), segment],
        atol=1e-9,
    )
    assert np.mean(compute_distances(segment).argmin(axis=1) == segment) >= 0.95
    costs = []
    for seed in range(5):
        labels = np.random.default_rng(seed).integers(8, size=len(points))
        for _ in range(60):
            labels = compute_distances(labels).argmin(axis=1)
        costs.append((compute_distances(labels).min(axis=1) ** 2).sum())
    assert (users.distance**2).sum() <= 1.1 * np.median(costs)


def test_approx_activity_quantiles(result, sql):
    counts = sql(preparation_sql.ACTIVITY_COUNTS)
    assert len(set(to_multiset(result, "level", "pct"))) == len(result) == 12
    for row in result.itertuples():
        ordered = np.sort(counts[counts.level == row.level].ratings)
        ranks = np.flatnonzero(ordered == row.ratings) + 1
        assert row.entities == len(ordered)
        assert (
            np.abs(ranks - len(ordered) * row.pct / 100).min()
            <= 0.001 * len(ordered) + 1
        )


def test_approx_isbn_raters(result, sql):
    exact = sql(
        f"WITH {TYPED_LINES} SELECT isbn, count(*) AS ratings, count(DISTINCT user_id) AS users "
        "FROM clean GROUP BY isbn"
    )
    assert to_multiset(result, "isbn", "ratings") == to_multiset(
        exact, "isbn", "ratings"
    )
    joined = exact.merge(result, on="isbn")
    assert (
        (joined.approx_users - joined.users).abs() <= np.maximum(2, 0.05 * joined.users)
    ).all()


def test_approx_recommendations(result, sql):
    exact = sql(f"WITH {TOP_K_LISTS} FROM lists")
    assert_ranked(result, "user_id", "book_id", "score")
    assert Counter(result.user_id) == Counter(exact.user_id)
    users, books = (vectors(sql(f"FROM {key[:4]}_factors"), key) for key in PAIR)
    expected = np.array(
        [users[row.user_id] @ books[row.book_id] for row in result.itertuples()]
    )
    np.testing.assert_allclose(result.score, expected, rtol=1e-12)
    assert (
        np.mean(expected >= result.user_id.map(exact.groupby("user_id").score.min()))
        >= 0.95
    )
    assert result.score.sum() >= 0.995 * exact.score.sum()


def test_approx_similar_books(result, sql):
    exact = sql(f"WITH {LIKES} FROM shared")
    assert_ranked(result, "target_id", "book_id", "approx_shared_fans")
    assert set(result.target_id) == set(exact.target_id) and result.pos.max() <= 10
    joined = result.merge(exact, on=["target_id", "book_id"], how="left")
    assert (joined.approx_shared_fans == joined.shared_fans).all()
    assert joined.shared_fans.sum() >= 0.95 * exact[exact.place <= 10].shared_fans.sum()


def test_approx_similar_readers(result, usable):
    user_books = [
        (user, books)
        for user, books in usable.groupby("user_id").book_id.agg(set).items()
    ]
    user_books = [(user, books) for user, books in user_books if len(books) >= 20]
    expected = {
        (a, b, len(books_a & books_b), len(books_a & books_b) / len(books_a | books_b))
        for (a, books_a), (b, books_b) in itertools.combinations(user_books, 2)
        if 2 * len(books_a & books_b) >= len(books_a | books_b)
    }
    actual = to_multiset(result, *result.columns)
    assert set(actual) <= expected and len(actual) == len(result)
    assert len(expected) - len(actual) <= max(1, 0.1 * len(expected))


def test_match_book_editions(result, sql):
    assert sorted(result.isbn) == sorted(sql(preparation_sql.INGEST_CATALOG).isbn)
    works = result.groupby("work_id").isbn
    assert works.transform("min").equals(result.work_id)
    assert works.transform("size").equals(result.editions)
    match_keys = [
        result[name].str.lower().str.split().str.join(" ")
        for name in ("title", "author")
    ]
    assert result.groupby(match_keys).work_id.nunique().max() == 1


def test_work_stats(result, sql, spark, folders, folder):
    works = named_queries()["match_book_editions"](spark, folders[folder]).toPandas()
    by_work = (
        sql(f"WITH {TYPED_LINES} FROM clean").merge(works, on="isbn").groupby("work_id")
    )
    assert (
        dict(zip(result.work_id, result.rated_by_users))
        == by_work.user_id.nunique().to_dict()
    )
    np.testing.assert_allclose(
        result.avg_rating, by_work.rating.mean()[result.work_id], rtol=1e-6
    )


def test_retrain_and_promote(result, sql, learnable):
    stored, candidate = (
        result.set_index("model").loc[name] for name in ("stored", "candidate")
    )
    test = sql(f"WITH {TEST} FROM test")
    merge_sql = preparation_sql.MERGE_RATING_EVENTS
    train = sql(
        f"WITH {TEST} FROM ({merge_sql}) ANTI JOIN test USING (user_id, book_id)"
    )
    users, books = (
        vectors(sql(f"FROM {side}_factors"), f"{side}_id") for side in ("user", "book")
    )
    scorable = test[test.user_id.isin(users) & test.book_id.isin(books)]
    common = filter_scorable(scorable, train)
    assert stored.iloc[:4].tolist() == [
        len(users),
        len(books),
        len(scorable),
        len(common),
    ]
    counts = [
        train.user_id.nunique(),
        train.book_id.nunique(),
        len(filter_scorable(test, train)),
    ]
    assert candidate.iloc[:4].tolist() == [*counts, len(common)]
    errors = [
        users[row.user_id] @ books[row.book_id] - row.rating
        for row in common.itertuples()
    ]
    assert [stored.rmse, stored.mae] == pytest.approx(
        [rms(errors), np.abs(errors).mean()]
    )
    assert candidate.serving == (candidate.rmse < stored.rmse) != stored.serving
    assert not learnable or candidate.rmse <= 0.85 * stored.rmse


def test_backtest_deliveries(result, sql, learnable):
    clean = sql(f"WITH {TYPED_LINES} SELECT *, isbn AS book_id FROM clean")
    assert sorted(result.received_on) == sorted(set(clean.received_on))[1:]
    for row in result.itertuples():
        train = clean[clean.received_on < row.received_on]
        for key in PAIR:
            train = train[train.groupby(key).rating.transform("size") >= 20]
        test = clean[clean.received_on == row.received_on]
        scored = filter_scorable(test, train)
        assert row[2:5] == (len(train), len(test), len(scored))
        baseline_error = (
            rms(scored.rating - train.rating.mean()) if len(scored) else math.nan
        )
        assert row.baseline_rmse == pytest.approx(baseline_error, rel=1e-5, nan_ok=True)
    model_error, baseline_error = (
        (result.scored_rows * result[n] ** 2).sum() for n in ("rmse", "baseline_rmse")
    )
    assert not learnable or model_error <= 0.75**2 * baseline_error


def test_learn_blended_ranking(result, usable, sql, learnable):
    assert_ranked(result, "user_id", "book_id", "score")
    relevant = set(to_multiset(sql(f"WITH {TEST} FROM test WHERE rating >= 8"), *PAIR))
    assert result.hit.tolist() == [
        pair in relevant for pair in zip(result.user_id, result.book_id)
    ]
    likes = Counter(book for _, book in to_multiset(usable[usable.rating >= 8], *PAIR))
    by_likes = sorted(set(usable.book_id), key=lambda book: (-likes[book], book))
    popular_hits = 0
    recs = result.groupby("user_id").book_id.agg(set)
    for user, rated in usable.groupby("user_id").book_id.agg(set).items():
        eligible, user_recs = [
            book for book in by_likes if book not in rated
        ], recs.get(user, set())
        assert user_recs <= set(eligible) and len(user_recs) == min(10, len(eligible))
        popular_hits += sum((user, book) in relevant for book in eligible[:10])
    assert not learnable or result.hit.sum() > 1.1 * popular_hits


def test_stream_live_recommendations(result, sql):
    assert_live_recommendations(result, sql)


def assert_live_recommendations(result, sql):
    books = vectors(sql("FROM book_factors"), "book_id")
    current = sql(preparation_sql.MERGE_RATING_EVENTS)
    affected = current[current.user_id.isin(current[current.origin != "kept"].user_id)]
    assert_ranked(result, "user_id", "book_id", "score")
    expected_rows = 0
    for user, rated in affected[affected.book_id.isin(books)].groupby("user_id"):
        user_vector = solve_nonnegative_ridge(
            np.array([books[b] for b in rated.book_id]), rated.rating.to_numpy(float)
        )
        scores = {
            book: user_vector @ books[book] for book in set(books) - set(rated.book_id)
        }
        actual = result[result.user_id == user].sort_values("pos")
        assert actual.score.tolist() == pytest.approx(
            sorted(scores.values())[::-1][:10], abs=1e-7
        )
        assert actual.score.tolist() == pytest.approx(
            actual.book_id.map(scores).tolist(), abs=1e-7
        )
        assert (actual.ratings == len(rated)).all()
        expected_rows += len(actual)
    assert len(result) == expected_rows > 0


def test_similar_books_by_content(result, sql):
    books = sql(f"""WITH {TYPED_LINES} SELECT isbn, catalog.title,
        coalesce(min(author) FILTER (author NOT IN {MISSING}), '') AS author
        FROM catalog JOIN raw_books USING (isbn) GROUP BY ALL""")
    vocabulary, doc_terms = {}, [
        (row, (field, word))
        for field in ("title", "author")
        for row, text in enumerate(books[field])
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    ]
    doc_terms = [
        (row, vocabulary.setdefault(term, len(vocabulary))) for row, term in doc_terms
    ]
    weights = np.zeros((len(books), len(vocabulary)))
    weights[tuple(zip(*doc_terms))] = 1
    weights *= np.log(len(books) / weights.sum(axis=0))
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    similarities = weights @ weights.T * (1 - np.eye(len(books)))
    isbn_index = {isbn: row for row, isbn in enumerate(books.isbn)}
    expected = similarities[
        result.target_isbn.map(isbn_index), result.isbn.map(isbn_index)
    ]
    assert (expected > 0).all() and np.allclose(result.similarity, expected)
    assert_ranked(result.round(9), "target_isbn", "isbn", "similarity")
    assert result.target_isbn.nunique() == similarities.any(axis=1).sum()
    assert expected.sum() >= 0.99 * np.sort(similarities)[:, -10:].sum()
