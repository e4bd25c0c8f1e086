"""Brute-force decision trees and metrics, using exact fractions, to verify the Spark results."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple


class Movie(NamedTuple):
    label: int
    features: dict[str, float]


class CandidateSplit(NamedTuple):
    split_gini: Fraction
    feature: str
    threshold: float
    left_rows: int
    left_good: int


def build_movies(feature_rows: list[dict]) -> dict[int, Movie]:
    """Group (movie, label, feature, value) rows into one ``Movie`` per movie ID."""
    features, labels = defaultdict(dict), {}
    for row in feature_rows:
        features[row["movie_id"]][row["feature"]] = row["feature_value"]
        labels[row["movie_id"]] = row["label"]
    return {
        movie_id: Movie(label, features[movie_id]) for movie_id, label in labels.items()
    }


def _weighted_gini_impurity(row_count: int, good_rows: int) -> Fraction:
    return Fraction(2 * good_rows * (row_count - good_rows), row_count or 1)


def list_candidate_splits(
    movies: list[Movie], feature: str, min_leaf: int
) -> list[CandidateSplit]:
    """Return all valid splits on the given feature."""
    samples = sorted(
        (movie.features.get(feature, 0.0), movie.label) for movie in movies
    )
    row_count = len(samples)
    good_rows = sum(label for _, label in samples)
    splits, left_good = [], 0
    for left_rows, ((lower, label), (upper, _)) in enumerate(
        pairwise(samples), start=1
    ):
        left_good += label
        if upper - lower > 1e-7 and min_leaf <= left_rows <= row_count - min_leaf:
            impurity = _weighted_gini_impurity(
                left_rows, left_good
            ) + _weighted_gini_impurity(row_count - left_rows, good_rows - left_good)
            splits.append(
                CandidateSplit(
                    impurity / row_count,
                    feature,
                    (lower + upper) / 2,
                    left_rows,
                    left_good,
                )
            )
    return splits


def best_cut_of_each_feature(
    movies: list[Movie], min_leaf: int
) -> dict[str, CandidateSplit]:
    """Return the split with the lowest Gini impurity for each feature that has a valid split."""
    feature_names = {name for movie in movies for name in movie.features}
    return {
        name: min(splits)
        for name in feature_names
        if (splits := list_candidate_splits(movies, name, min_leaf))
    }


def fit_tree(
    movies: list[Movie], max_depth: int = 3, min_leaf: int = 3, path: str = "T"
) -> dict:
    """Fit a decision tree and return its node table rows, keyed by node path."""
    row_count = len(movies)
    good_rows = sum(movie.label for movie in movies)
    can_split = len(path) <= max_depth and 0 < good_rows < row_count
    candidates = best_cut_of_each_feature(movies, min_leaf) if can_split else {}
    best_split = min(candidates.values(), default=None)
    tree = {
        path: {
            "node_path": path,
            "feature": best_split and best_split.feature,
            "threshold": best_split and best_split.threshold,
            "row_count": row_count,
            "good_rows": good_rows,
            "gini": float(
                _weighted_gini_impurity(row_count, good_rows) / (row_count or 1)
            ),
            "predicted": int(2 * good_rows > row_count),
        }
    }
    for branch in "LR" if best_split else "":
        child_movies = [
            movie for movie in movies if _choose_branch(tree[path], movie) == branch
        ]
        tree |= fit_tree(child_movies, max_depth, min_leaf, path + branch)
    return tree


def _choose_branch(node: dict, movie: Movie) -> str:
    return (
        "L"
        if movie.features.get(node["feature"], 0.0) <= node["threshold"] + 1e-9
        else "R"
    )


def find_leaf(tree: dict, movie: Movie) -> dict:
    """Traverse the tree and return the leaf node for the movie."""
    path = "T"
    while tree[path]["feature"]:
        path += _choose_branch(tree[path], movie)
    return tree[path]


def score(tree: dict, movies: list[Movie]) -> dict:
    """Compute a tree's confusion matrix, accuracy, precision and recall."""
    outcomes = [(find_leaf(tree, movie)["predicted"], movie.label) for movie in movies]
    tp, fp, fn, tn = map(outcomes.count, [(1, 1), (1, 0), (0, 1), (0, 0)])
    return {
        "rows": len(movies),
        **{"tp": tp, "fp": fp, "fn": fn, "tn": tn},
        "acc": (tp + tn) / (len(movies) or 1),
        "precision": tp / (tp + fp or 1),
        "recall": tp / (tp + fn or 1),
    }


def compute_importances(tree: dict) -> dict[str, float]:
    """Compute feature importances as each feature's fraction of the total impurity decrease."""
    impurity = {
        path: _weighted_gini_impurity(node["row_count"], node["good_rows"])
        for path, node in tree.items()
    }
    gains = defaultdict(Fraction)
    for path, node in tree.items():
        if node["feature"]:
            gains[node["feature"]] += (
                impurity[path] - impurity[path + "L"] - impurity[path + "R"]
            )
    return {
        name: float(gain / sum(gains.values())) for name, gain in gains.items() if gain
    }


class Fold(NamedTuple):
    tree: dict
    train: dict
    validation: dict
    test: dict

    def metrics(self, *splits: str) -> dict[str, float]:
        """Return the metrics for the given splits, keyed by their report column names."""
        names = ("acc", "precision", "recall")
        return {
            f"{split}_{name}": getattr(self, split)[name]
            for split in splits
            for name in names
        }


def cross_validate(
    movies: dict[int, Movie], fold_by_movie: dict[int, int], **tree_params
) -> list[Fold]:
    """Fit and evaluate one tree for each of five folds. Fold -1 is the holdout set."""

    def select_folds(*folds: int) -> list[Movie]:
        return [
            movie
            for movie_id, movie in movies.items()
            if fold_by_movie.get(movie_id) in folds
        ]

    results = []
    for fold in range(5):
        datasets = (
            select_folds(*set(range(5)) - {fold}),
            select_folds(fold),
            select_folds(-1),
        )
        tree = fit_tree(datasets[0], **tree_params)
        results.append(Fold(tree, *(score(tree, dataset) for dataset in datasets)))
    return results


def best_fold(folds: list[Fold]) -> int:
    """Return the index of the first fold with the highest validation accuracy."""
    return max(range(len(folds)), key=lambda fold: folds[fold].validation["acc"])


def group_folds_by_round(splits: list[tuple]) -> dict[int, dict[int, int]]:
    """Group (movie, round, fold) rows into ``{round_no: {movie_id: fold_no}}``."""
    rounds = defaultdict(dict)
    for movie_id, round_no, fold_no in splits:
        rounds[round_no][movie_id] = fold_no
    return dict(rounds)
