"""Run an experiment from the command line: ``python -m cinegrove DATA OUTPUT [options]``."""

import argparse
import logging
from collections.abc import Sequence

from cinegrove.options import (
    TAG_MODES,
    ExperimentOptions,
    FeatureOptions,
    SplitOptions,
    TreeOptions,
)
from cinegrove.plans.deliveries import create_delivery_source
from cinegrove.plans.experiment import BOX_STATISTICS, REPORT, run_experiment
from cinegrove.session import build_session
from cinegrove.sources.csv_files import create_csv_source
from cinegrove.sources.store import Store
from cinegrove.sources.tables import Source, create_table_source


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinegrove",
        description="Learn which movies are rated above average, and report how well that works.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("data", help="where the input lies")
    add("output", help="where features, splits, trees, the run log and the report go")
    add(
        "--input",
        choices=("csv", "tables", "deliveries"),
        default="csv",
        help="three CSV files, three Parquet tables, or the table of delivered CSV lines",
    )
    add(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted CSV fields",
    )
    add("--resume", action="store_true", help="keep what an earlier attempt has logged")
    add(
        "--tags",
        choices=TAG_MODES,
        default=FeatureOptions.tag_mode,
        help="kind of tag features",
    )
    add(
        "--top-tags",
        type=int,
        default=FeatureOptions.top_tags,
        help="most used tags to keep",
    )
    add("--binned", action="store_true", help="reduce activity to two ordinal bins")
    add(
        "--max-depth",
        type=int,
        default=TreeOptions.max_depth,
        help="levels below a tree's root",
    )
    add(
        "--min-leaf",
        type=int,
        default=TreeOptions.min_leaf,
        help="fewest movies in a leaf",
    )
    add("--runs", type=int, default=ExperimentOptions.runs, help="holdouts to draw")
    add(
        "--folds",
        type=int,
        default=SplitOptions.folds,
        help="folds of each cross-validation",
    )
    add(
        "--holdout",
        type=float,
        default=SplitOptions.holdout_share,
        help="share kept for testing",
    )
    add(
        "--seed", type=int, default=SplitOptions.seed, help="decides holdouts and folds"
    )
    return parser


def _create_source(store: Store, args: argparse.Namespace) -> Source:
    if args.input == "tables":
        return create_table_source(store.spark, args.data)
    if args.input == "deliveries":
        return create_delivery_source(store, args.data)
    return create_csv_source(store.spark, args.data, args.multi_line)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the experiment and print its report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        options = ExperimentOptions(
            FeatureOptions(args.tags, args.top_tags, args.binned),
            TreeOptions(args.max_depth, args.min_leaf),
            SplitOptions(args.holdout, args.folds, args.seed),
            args.runs,
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cinegrove").setLevel(logging.INFO)
    store = Store(build_session(), args.output)
    run_experiment(store, _create_source(store, args), options, args.resume)
    store.read(REPORT).show(options.runs)
    store.read(BOX_STATISTICS).show()


if __name__ == "__main__":
    main()
