"""Synthetic catalog, including edge-case rows, where dramas and popular movies are rated higher."""

import random

from tests import awkward

_GENRES = ["Drama", "Comedy", "Sci-Fi", "Heist", "Kid's Corner"]
_TAGS = [f"tag {n}" for n in range(120)]


def tables(movie_count: int = 160) -> dict[str, list[tuple]]:
    """Generate the movie tables and three saved splits deterministically."""
    rng = random.Random(11)
    movies, ratings, tags = (
        list(awkward.TABLES[name]) for name in ("movies", "ratings", "movie_tags")
    )
    for movie_id in range(1000, 1000 + movie_count):
        genres = rng.sample(_GENRES, rng.randint(1, 3))
        rating_count = rng.choice([1, 2, 3, 5, 9, 30])
        movies.append((movie_id, f"Movie {movie_id}", "|".join(genres)))
        mean_rating = 2.5 + 1.5 * ("Drama" in genres or rating_count == 30)
        for user_id in range(rating_count):
            timestamp = rng.randrange(6 * awkward.SECONDS_PER_DAY)
            ratings.append(
                (
                    user_id,
                    movie_id,
                    round(2 * rng.gauss(mean_rating, 0.9)) / 2,
                    timestamp,
                )
            )
            if rng.random() < 0.6:
                tags.append(
                    (
                        user_id,
                        movie_id,
                        rng.choice(_TAGS[: rng.choice([5, 120])]),
                        timestamp,
                    )
                )
    splits = [
        (movie[0], round_no, rng.choice([-1, -1, 0, 1, 2, 3, 4]))
        for round_no in range(3)
        for movie in rng.sample(movies, len(movies) - 5)
    ]
    generated_tables = {
        "movies": movies,
        "ratings": ratings,
        "movie_tags": tags,
        "saved_splits": splits,
    }
    return awkward.TABLES | generated_tables
