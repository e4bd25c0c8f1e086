"""A decision tree bundled with its fitted feature state, for scoring new data."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.trees import node_paths
from cinegrove.operators.binning import Bins
from cinegrove.operators.features import FittedFeatures, fit_features
from cinegrove.operators.forest import Forest
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.training import grow_tree
from cinegrove.operators.validation import THRESHOLD_TOLERANCE
from cinegrove.operators.vectors import labelled_vectors, unlabelled_vectors
from cinegrove.options import FeatureOptions, TreeOptions
from cinegrove.sources.store import Store, Table
from cinegrove.sources.tables import MovieData

MODEL_TREE = Table("model_tree")
MODEL_TAGS = Table("model_tags")


@dataclass(frozen=True)
class Model:
    """A feature table's selected tags and bin edges, and a DataFrame of the tree trained on it."""

    features: FittedFeatures
    tree: DataFrame

    @classmethod
    def fit(
        cls,
        data: MovieData,
        feature_options: FeatureOptions,
        tree_options: TreeOptions = TreeOptions(),
    ) -> "Model":
        """Fit the features and train a tree on all labelled movies."""
        fitted_features, feature_table = fit_features(data, feature_options)
        return cls(
            fitted_features, grow_tree(labelled_vectors(feature_table), tree_options)
        )

    @classmethod
    def load(cls, store: Store) -> "Model":
        """Load the most recently saved model."""
        snapshot = store.snapshot()
        tree = snapshot.read(MODEL_TREE)
        metadata = snapshot.notes["model"]
        options = FeatureOptions(**metadata["options"])
        selected_tags = (
            Lookup.of(snapshot.read(MODEL_TAGS)) if options.with_tags else None
        )
        bins = {name: Bins(tuple(edges)) for name, edges in metadata["edges"].items()}
        return cls(FittedFeatures(options, selected_tags, bins), tree)

    def save(self, store: Store) -> None:
        """Save all components in one atomic commit, so readers never see a mix of two models."""
        with store.transaction() as txn:
            txn.replace(MODEL_TREE, self.tree)
            if self.features.kept is not None:
                txn.replace(MODEL_TAGS, self.features.kept.table)
            edges = {name: bins.edges for name, bins in self.features.bins.items()}
            txn.notes["model"] = {
                "options": asdict(self.features.options),
                "edges": edges,
            }

    def score(self, data: MovieData) -> DataFrame:
        """Return each catalog movie's features, ``node_path``, ``good_share`` and ``predicted``.

        Nothing is refitted: tags not selected during fitting are ignored, and out-of-range values
        are assigned to the nearest bin.
        """
        vectors = unlabelled_vectors(self.features.describe(data))
        forest = Forest.of(self.tree.withColumn("paths", node_paths(F.col("nodes"))))
        predictions = forest.predict(vectors, THRESHOLD_TOLERANCE)
        return predictions.withColumn(
            "node_path", F.col("paths")[F.col("leaf_no")]
        ).drop("paths")
