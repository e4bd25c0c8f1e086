"""Streaming jobs that score movies with saved trees, or train new trees, as events arrive."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinegrove.operators.activity import dated_event_measures, event_measures
from cinegrove.operators.features import feature_rows
from cinegrove.operators.forest import Forest, majority_votes
from cinegrove.operators.sampling import assign_splits
from cinegrove.operators.validation import CrossValidation, with_folds
from cinegrove.operators.vectors import labelled_vectors, unlabelled_vectors
from cinegrove.options import SplitOptions, TreeOptions
from cinegrove.plans.experiment import TREES, export_fold_trees, summarize_rounds
from cinegrove.plans.refresh import MOVIE_TOTALS, add_events, build_key_filter
from cinegrove.session import checkpoint
from cinegrove.sources.run_logs import RUN_LOG
from cinegrove.sources.store import Transaction, Table, keep_latest
from cinegrove.streaming.job import StreamJob

VOTES = Table("votes", keep_latest("model_name", "movie_id"))


class RescoringStream(StreamJob):
    """Maintains each saved model's majority vote for every catalog movie that has an event."""

    def start(
        self, movies: DataFrame, trees: DataFrame, ratings: DataFrame, tags: DataFrame
    ) -> StreamingQuery:
        """Start the query with static ``movies`` and ``trees``, and streaming ratings and tags.

        Each batch rescores only the movies whose activity changed. Resuming from an existing output
        directory requires the same trees.
        """
        forest = Forest.of(trees)
        trees_checksum = F.bit_xor(
            F.xxhash64("tree_id", "model_name", F.to_json("nodes"))
        )

        def rescore_batch(txn: Transaction, batch_df: DataFrame) -> None:
            totals = txn.upsert(MOVIE_TOTALS, add_events(txn, batch_df))
            changed_movies = movies.transform(build_key_filter("movie_id", totals))
            vectors = unlabelled_vectors(changed_movies.join(totals, "movie_id"))
            txn.upsert(
                VOTES, majority_votes(forest.predict(vectors), "total_interacts")
            )

        measures = dated_event_measures(ratings, tags).drop("tag")
        return self._start(
            measures,
            rescore_batch,
            trees=forest.trees.table.agg(trees_checksum).first()[0],
        )

    def current(self) -> DataFrame:
        """Return the latest vote for each model and movie."""
        return self.store.read(VOTES)


class RetrainingStream(StreamJob):
    """Runs one round of the default experiment per micro-batch, using all events seen so far.

    The round number is the batch ID, so a replayed batch gets the same split. The best tree and the
    run log record are committed atomically. Set ``every`` to control the retraining interval.
    """

    def start(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        tags: DataFrame,
        limits: TreeOptions = TreeOptions(),
        split: SplitOptions = SplitOptions(),
    ) -> StreamingQuery:
        """Start the query with a static movie catalog and streaming ratings and tags."""

        def retrain_on_batch(txn: Transaction, batch_df: DataFrame) -> None:
            txn.upsert(MOVIE_TOTALS, add_events(txn, batch_df))
            vectors = checkpoint(
                labelled_vectors(feature_rows(movies, txn.read(MOVIE_TOTALS)))
            )
            rounds = [txn.notes["batch_id"]]
            examples = with_folds(
                vectors, assign_splits(vectors, rounds, split), rounds
            )
            validation = CrossValidation.fit(
                examples, dict.fromkeys(rounds, limits), split.folds
            )
            records = validation.log_records(validation.fold_scores())
            run_log = txn.append(
                RUN_LOG, records.withColumnRenamed("trial_no", "round_no")
            )
            is_best_fold = F.col("fold_no") == run_log.first().best_model_index
            txn.append(TREES, export_fold_trees(validation).where(is_best_fold))

        measures = event_measures(ratings, tags).drop("tag")
        return self._start(
            measures, retrain_on_batch, **asdict(limits), **asdict(split)
        )

    def trees(self) -> DataFrame:
        """Return the published trees. The latest has the highest ``tree_id``."""
        return self.store.read(TREES)

    def current(self) -> DataFrame:
        """Return the sizes and scores of every retraining round so far."""
        return summarize_rounds(self.store.read(RUN_LOG))
