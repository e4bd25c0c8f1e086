"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

import json
from datetime import datetime, timezone

SECONDS_PER_DAY = 86_400
NAN = float("nan")
BIG_ID = 5_000_000_000

MOVIES = [
    (1, "Alpha (1995)", "Adventure|Sci-Fi"),
    (2, "Beta, The (1996)", "Comedy|Kid's Corner"),
    (3, 'Gamma "G"', "Film-Noir|Comedy|film noir"),
    (4, "Delta", "(no genres listed)"),
    (5, "Never rated, but tagged", "Western|Comedy"),
    (6, None, None),
    (7, "Empty genres", ""),
    (8, "Genres that sound like columns", "Title|Index|a|total interacts"),
    (9, "All ratings missing", "Großstadt|怪談|ΟΔΟΣ"),
    (10, "No dated event", " Comedy\t;Drama "),
    (11, "Nothing at all", "Drama"),
    (BIG_ID, "Alpha (1995)", "Comedy"),
]

RATINGS = [
    *[(1, 1, 5.0, 0)] * 3,
    (2, 1, 4.0, SECONDS_PER_DAY - 1),
    (3, 1, 4.5, SECONDS_PER_DAY),
    (None, 1, NAN, -1),
    (1, 2, 1.5, 100),
    (1, 2, -1.0, 15_338 * SECONDS_PER_DAY + 40_000),
    (1, 3, 3.0, 2 * SECONDS_PER_DAY),
    (1, 4, 0.5, -30_000_000_000),
    (2, 4, 1.5, 250_000_000_000),
    (1, 6, 3.5, None),
    (1, 6, None, 300),
    (1, 7, 10.0, -SECONDS_PER_DAY),
    (1, 7, 2.0, -SECONDS_PER_DAY - 1),
    (1, 8, 4.25, 5),
    (1, 9, NAN, 5),
    (2, 9, None, 6),
    (1, 10, 2.0, None),
    (1, BIG_ID, 4.0, 7),
    (1, 99, 4.0, 400),
    (1, 98, None, None),
    (1, None, 0.5, 400),
    (None, None, None, None),
]

MOVIE_TAGS = [
    *[(1, 1, "sci-fi", 10)] * 2,
    (2, 1, "Sci Fi", None),
    (3, 5, "SCI-FI", 30),
    (3, 5, "sci_fi", SECONDS_PER_DAY + 30),
    (4, None, "sci fi", 40),
    (1, 3, "Prize (Best Picture)", 2 * SECONDS_PER_DAY),
    (2, 97, "prize (best picture)", SECONDS_PER_DAY),
    *[(2, 2, "again, again, again", 20)] * 2,
    (1, 4, None, 1),
    (None, 10, None, None),
    (1, 4, "nan", 1),
    (1, 8, "NaN", 1),
    (1, 6, "", 1),
    (1, 7, "", 2),
    (1, 2, "Straße", 3),
    (1, 3, "STRASSE", 4),
    (1, 2, "οδος 👍", 3),
    (1, 9, "ΟΔΟΣ 👍", 3),
    (1, 1, "de\u0301ja\u0300 vu", 3),
    (1, 1, "déjà vu", 3),
    (1, 1, " sci-fi", 3),
    (1, 8, "line\nbreak\u00a0½", 3),
    (1, 8, "very long; " * 400, 3),
    *[(1, None, "on no movie", 3)] * 5,
]

_DELIVERIES = {
    (100, "movies.csv"): [
        "\ufeffmovieId,title,genres\r",
        '20,"Quoted, ""twice"" (2024)",Drama|Comedy\r',
        '21,Back\\slash and 5" reel,NA',
        '"1","Alpha (1995)","Adventure|Sci-Fi"',
        "2,Beta retitled",
        "6,,",
        ",No id,Drama",
        '22,"Unclosed,Drama',
        '22,"Closed" late,Drama',
        "22,Too,many,fields",
        "22,Trailing,comma,",
        "x22,Bad id,Drama",
        " \t",
        "",
        "movieId,title,genres",
        '23,"' + 'long ""text"", ' * 3000 + '",Drama',
    ],
    (100, "ratings.csv"): [
        "userId,movieId,rating,timestamp",
        *["1,20,4.5,1704067200"] * 2,
        '"1","21","2","1704067300"\r',
        "1,1,0.5,50",
        "1,5,5.0,35",
        "1,23,NaN,#N/A N/A",
        "1,20",
        ",,,",
        "1,96,1.0,-1",
        "1,20,4.,1",
        "1,20, 4.0,1",
        "1,20,1e1,1",
        "1,20,4.0,1234567890123456789",
        "1,20,4.0,1\r\r",
        "1,\uff12\uff10,4.0,1",
        '1,x,"4.0,1,1,1',
        "1,x,4.0,1,1",
    ],
    (100, "tags.csv"): [
        "userId,movieId,tag,timestamp",
        "1,20,007,1704067200",
        "1,20,  spaced  ,1704153600",
        '1,1,"NA",20',
        '1,1,"""",20',
        '1,21, "not, quoted",20',
        "1,21,#hash\rreturn,",
    ],
    (200, "movies.csv"): [
        "movieId,title,genres",
        "20,Corrected,",
        "11,Nothing at all,Comedy",
    ],
    (200, "ratings.csv"): [
        "userId,movieId,rating,timestamp",
        "2,20,1.0,1704067201",
        "2,2,5,100",
    ],
    (200, "tags.csv"): ["userId,movieId,tag,timestamp"],
}

CSV_LINES = [
    (line_id, *line)
    for line_id, line in enumerate(
        (delivery_id, file_name, line_no, text)
        for (delivery_id, file_name), texts in _DELIVERIES.items()
        for line_no, text in enumerate(texts, start=1)
    )
]


def _make_record(test_acc: float, **overrides) -> dict:
    record = {
        "best_model_index": 1,
        "validation_acc": [0.6, 0.8, 0.8, 0.7, 0.5],
        "validation_recall": [0.1, 0.2, 0.3, 0.4, 0.5],
        "validation_precision": [0.5, 0.4, 0.3, 0.2, 0.1],
        "train_acc": [1, 0.9, 0.8, 0.7, 0],
        "train_recall": [0.11, 0.21, 0.31, 0.41, 0.51],
        "train_precision": [0.51, 0.41, 0.31, 0.21, 0.11],
        "test_acc": test_acc,
        "test_recall": 0.5,
        "test_precision": 1e-3,
        "feature_importance": {"drama": 0.75, "007": 0.25, "Drama": 0},
        **overrides,
    }
    return {name: value for name, value in record.items() if value is not None}


def _make_options_json(runs: int, **overrides) -> str:
    options = {
        "data_folder": "data",
        "output_folder": "out",
        "runs": runs,
        "depth": 3,
        "min_leaf_samples": 3,
        "with_tags": False,
        "tag_nums": 10,
        "hash_tags": False,
        "kbeans": False,
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in options.items() if value is not None}
    )


def _make_log_json(*records: dict) -> str:
    return json.dumps(records, indent=4)


_LOG_WITH_OUTLIER = _make_log_json(
    _make_record(0.5), *(_make_record(n / 100) for n in range(66, 75))
)
_INVALID_LOG = _make_log_json(
    _make_record(0.7, best_model_index=2),
    _make_record(0.7, best_model_index=-1, feature_importance={}),
    _make_record(0.6, best_model_index=7, feature_importance=None),
    _make_record(None, best_model_index=None, train_recall=[0.1, 0.2, 0.3, 0.4, 0.5]),
    _make_record(0.9, validation_acc=None, train_acc=[0.5], train_precision=[]),
    {},
)

RUN_LOGS = [
    (experiment_id, folder, datetime(2024, 1, day, tzinfo=timezone.utc), options, log)
    for experiment_id, folder, day, options, log in [
        (1, "shrinks", 1, _make_options_json(10), _LOG_WITH_OUTLIER),
        (
            2,
            "shrinks",
            2,
            _make_options_json(2, tag_nums=99, hash_tags=True),
            _make_log_json(*[_make_record(0.7)] * 2),
        ),
        (
            4,
            "ends cut off",
            1,
            _make_options_json(10, with_tags=True),
            _make_log_json(_make_record(0.6)),
        ),
        (3, "ends cut off", 2, None, _LOG_WITH_OUTLIER[:2500]),
        (
            5,
            "tie",
            1,
            _make_options_json(1, with_tags=True, hash_tags=True),
            _make_log_json(_make_record(0.1)),
        ),
        (6, "tie", 1, _make_options_json(6, kbeans=True), _INVALID_LOG),
        (
            7,
            "Tie",
            1,
            _make_options_json(1, hash_tags=None),
            " " + _make_log_json(_make_record(0.2)) + "\n",
        ),
        (8, "no log", 1, _make_options_json(1), None),
        (9, "empty text", 1, _make_options_json(1), ""),
        (10, "empty array", 1, _make_options_json(0), "[]"),
        (11, "an object", 1, _make_options_json(1), json.dumps(_make_record(0.3))),
        (
            12,
            "trailing text",
            1,
            _make_options_json(1),
            _make_log_json(_make_record(0.3)) + "]",
        ),
        (
            13,
            "options cut off",
            1,
            _make_options_json(1)[:-1],
            _make_log_json(_make_record(0.3)),
        ),
        (
            14,
            "no objects",
            1,
            _make_options_json(3),
            json.dumps([1, None, _make_record(0.4)]),
        ),
    ]
]

SAVED_SPLITS = [
    (movie_id, round_no, (position + round_no) % 6 - 1)
    for round_no in (0, 2)
    for position, movie_id in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99, BIG_ID])
]


def _make_leaf(node_no: int, bad_rows: int, good_rows: int) -> tuple:
    return node_no, None, None, None, None, bad_rows, good_rows


SAVED_TREES = [
    (1, "even", 0, [_make_leaf(0, 2, 2)]),
    (
        2,
        "even",
        1,
        [
            (0, "genre:comedy", 0.5, 1, 2, 5, 5),
            _make_leaf(1, 4, 1),
            _make_leaf(2, 1, 4),
        ],
    ),
    (
        3,
        "odd",
        0,
        [(0, "genre:gone", 0.5, 2, 1, 3, 6), _make_leaf(1, 1, 2), _make_leaf(2, 2, 4)],
    ),
    (
        BIG_ID,
        "odd",
        3,
        [
            (0, "total_interacts", 3.0, 6, 4, 20, 20),
            _make_leaf(1, 0, 5),
            (2, "genre:film_noir", 1.0, 7, 8, 5, 7),
            _make_leaf(3, 9, 1),
            (4, "var_day_interacts", 0.6, 2, 1, 5, 12),
            _make_leaf(5, 6, 7),
            (6, "total_interacts", 0.0, 3, 5, 15, 8),
            _make_leaf(7, 4, 4),
            _make_leaf(8, 1, 3),
        ],
    ),
]

PREDICTION_LOG = [
    *[("tied", 0, 1, 1, "validation", 1, 1)] * 3,
    ("tied", 0, 1, 2, "validation", 0, 1),
    ("tied", 0, 1, 3, "validation", 0, None),
    *[("tied", 0, 1, 8, "test", 0, 1)] * 2,
    ("tied", 0, 1, 6, "test", 1, 0),
    ("tied", 0, 1, 7, "test", 1, 1),
    ("tied", 0, 1, 9, "test", 1, None),
    ("tied", 0, 1, 99, "test", 1, 1),
    ("tied", 0, 1, 4, "train", 1, 0),
    ("tied", 0, 3, 1, "validation", 1, 0),
    ("tied", 0, 3, 2, "validation", 0, 0),
    ("tied", 0, 3, 8, "test", 0, 0),
    ("all wrong", 0, 0, 3, "test", 1, 1),
    ("all wrong", 0, 2, 1, "validation", 1, 0),
    ("all wrong", 1, 0, 3, "test", 1, 0),
    ("all wrong", 1, 4, 1, "train", 1, None),
]

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "movie_tags": MOVIE_TAGS,
    "csv_lines": CSV_LINES,
    "run_logs": RUN_LOGS,
    "saved_splits": SAVED_SPLITS,
    "saved_trees": SAVED_TREES,
    "prediction_log": PREDICTION_LOG,
}
