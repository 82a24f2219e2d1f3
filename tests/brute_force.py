"""Brute-force reference implementations for verifying the library's results."""

from collections import defaultdict

import numpy as np


def solve_nonnegative_ridge(factors, ratings, reg=0.1):
    """Solve nonnegative ridge regression with the Lawson-Hanson active set method."""
    rank = factors.shape[1]
    gram = factors.T @ factors + reg * len(ratings) * np.eye(rank)
    rhs = factors.T @ ratings
    x, free = np.zeros(rank), np.zeros(rank, bool)
    while (neg_gradient := np.where(free, 0, rhs - gram @ x)).max() > 1e-10:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(rank)
            candidate[free] = np.linalg.solve(gram[free][:, free], rhs[free])
            infeasible = free & (candidate <= 0)
            if not infeasible.any():
                break
            x += (x[infeasible] / (x - candidate)[infeasible]).min() * (candidate - x)
            free &= x > 1e-14
        x = candidate
    return x


def top_k_by_dot_product(queries, candidates, k, excluded=(), decimals=None):
    """Return the top ``k`` (query, position, candidate, score) rows from ``(id, vector)`` lists."""
    results, excluded = [], set(excluded)
    for query_id, query_vector in queries:
        scored = []
        for candidate_id, candidate_vector in candidates:
            if (query_id, candidate_id) not in excluded:
                score = np.cumsum(
                    np.array(query_vector, float) * np.array(candidate_vector, float)
                )[-1]
                scored.append(
                    (
                        -(score if decimals is None else score.round(decimals)),
                        candidate_id,
                    )
                )
        results += [
            (query_id, pos, c, -s) for pos, (s, c) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def also_liked(likes, n):
    """Return co-liked books as (target, position, book, title, shared users, mean rating) rows."""
    results = []
    for target in {book for _, book, _, _ in likes}:
        target_users, groups = {
            user for user, book, _, _ in likes if book == target
        }, defaultdict(list)
        for user, book, rating, title in likes:
            if user in target_users and book != target and title is not None:
                groups[book, title].append((user, rating))
        entries = [
            (
                *key,
                len({user for user, _ in group}),
                sum(r for _, r in group) / len(group),
            )
            for key, group in groups.items()
        ]
        entries.sort(key=lambda entry: (-entry[2], -entry[3], entry[0], entry[1]))
        results += [(target, pos, *entry) for pos, entry in enumerate(entries[:n], 1)]
    return sorted(results)


def components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
