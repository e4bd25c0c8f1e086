"""Test the feature pipeline on a small CSV dataset with hand-computed expected values."""

import pytest

from cinegrove.__main__ import main
from cinegrove.operators.labels import label_movies, rating_totals
from cinegrove.operators.reports import audit_logs, leaderboard
from cinegrove.operators.variants import FeatureVariants
from cinegrove.options import FeatureOptions
from cinegrove.plans.feature_store import get_or_build_features
from cinegrove.session import create_local_df
from cinegrove.sources.csv_files import create_csv_source
from cinegrove.sources.run_logs import read_result_folders, with_options, with_rounds
from cinegrove.sources.store import Store
from cinegrove.sources.tables import SCHEMAS

CSV_FILES = {
    "movies.csv": """\
movieId,title,genres
1,Alpha (1995),Adventure|Sci-Fi
2,"Beta, The (1996)",Comedy|Children's
3,"Gamma ""G"", Part 2 (1997)",Film-Noir|Comedy
4,Delta (1998),(no genres listed)
5,Unrated (1999),Western
6,Blank (2000),
""",
    "ratings.csv": """\
userId,movieId,rating,timestamp
1,1,5.0,0
2,1,4.0,86399
3,1,4.5,86400
1,2,1.5,100
2,2,2.5,200
3,2,2.0,172800
1,3,3.0,172800
1,4,0.5,0
2,4,1.5,864000
1,6,3.5,300
1,99,4.0,400
""",
    "tags.csv": """\
userId,movieId,tag,timestamp
1,1,sci-fi,10
2,1,Sci Fi,20
3,5,SCI-FI,30
4,3,sci fi,172810
1,3,Prize (Best Picture),172900
2,2,prize (best picture),86500
3,1,Prize (Best Picture),86410
1,2,funny,150
2,4,NA,864001
""",
}

PLAIN = FeatureOptions()
BINNED = FeatureOptions(binned=True)
COUNTED = FeatureOptions("counted", top_tags=2)
HASHED = FeatureOptions("hashed", top_tags=2)
TOP_THREE_TAGS_OPTIONS = FeatureOptions("counted", top_tags=3)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    for filename, content in CSV_FILES.items():
        (data_dir / filename).write_text(content)
    return str(data_dir)


@pytest.fixture(scope="module")
def columns(spark, csv_dir):
    variant_options = [PLAIN, BINNED, COUNTED, HASHED, TOP_THREE_TAGS_OPTIONS]
    variants = FeatureVariants(
        create_csv_source(spark, csv_dir).load(), variant_options
    )

    def collect_columns(options):
        df = variants.table(options)
        return dict(
            zip(df.columns, zip(*sorted(df.collect()), strict=True), strict=True)
        )

    return collect_columns


def test_default_features(columns):
    features = columns(PLAIN)
    assert features["movie_id"] == (1, 2, 3, 4, 6)
    assert features["title"][2] == 'Gamma "G", Part 2 (1997)'
    assert features["mean_rating"] == (4.5, 2.0, 3.0, 1.0, 3.5)
    # The label threshold is exactly 3.0 only if movie ID 99 (absent from movies.csv) is
    # included and the per-movie mean ratings are weighted equally.
    assert features["label"] == (1, 0, 0, 0, 1)
    assert [" ".join(terms) for terms in features["genre_terms"]] == [
        "adventure sci_fi",
        "children comedy",
        "comedy film_noir",
        "no_genres_listed",
        "nan",
    ]
    assert features["max_day_interacts"] == (4, 3, 3, 2, 1)
    assert features["mean_day_interacts"] == pytest.approx((3, 5 / 3, 3, 1.5, 1))
    assert features["var_day_interacts"] == pytest.approx((2, 4 / 3, 0, 0.5, 0))
    assert features["total_interacts"] == (6, 5, 3, 3, 1)


def test_bin_fitting_includes_movies_absent_from_feature_table(columns):
    features = columns(BINNED)
    assert features["max_day_interacts"] == (2, 2, 2, 1, 0)
    assert features["total_interacts"] == (5, 4, 2, 2, 0)
    assert "mean_day_interacts" not in features and "var_day_interacts" not in features


def test_dropped_tags_are_excluded_from_interaction_counts(columns):
    features = columns(COUNTED)
    assert features["tag_count"] == (3, 1, 2, 0, 0)
    assert features["total_interacts"] == (6, 4, 3, 2, 1)
    assert features["tag_features"][0] == {
        "tag:__tag____tag__prize_": 1,
        "tag:__tag____tag__sci_fi": 2,
        "tag:best_picture": 1,
    }
    assert features["tag_features"][3:] == (None, None)


def test_top_tags_ties_are_broken_lexicographically(columns):
    assert columns(TOP_THREE_TAGS_OPTIONS)["tag_count"] == (3, 2, 2, 0, 0)


def test_hashed_tag_features_are_normalized_term_frequencies(columns):
    values = columns(HASHED)["tag_features"][0].values()
    assert sorted(map(abs, values)) == [0.25, 0.25, 0.5]


def test_features_are_rebuilt_when_csv_dialect_changes(spark, csv_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    for multi_line in (False, False, True):
        get_or_build_features(store, create_csv_source(spark, csv_dir, multi_line))
    assert store.snapshot().version == 2


def test_all_labels_are_zero_when_mean_ratings_are_equal(spark):
    rows = [{"movie_id": movie_id, "rating": 0.1} for movie_id in range(300)]
    movies, ratings = (
        create_local_df(spark, rows, SCHEMAS[name]) for name in ("movies", "ratings")
    )
    assert {
        row.label for row in label_movies(movies, rating_totals(ratings)).collect()
    } == {0}


def test_cli_reads_csv_files_and_writes_complete_run_log(spark, csv_dir, tmp_path):
    main(
        [
            csv_dir,
            str(tmp_path),
            *"--runs 2 --folds 2 --max-depth 1 --min-leaf 1".split(),
        ]
    )
    logs = with_rounds(with_options(read_result_folders(spark, str(tmp_path))))
    assert [row[1:4] for row in audit_logs(logs).collect()] == [("complete", 2, 0)]
    assert leaderboard(logs).first()[:8] == (csv_dir, 1, 1, "none", 0, False, 1, 2)
