"""Store features and splits, and reuse them while their sources and options are unchanged."""

from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.features import SharedAggregates, build_feature_table
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.vectors import feature_index, to_sparse_vectors
from cinegrove.options import FeatureOptions
from cinegrove.sources.files import fingerprint_files
from cinegrove.sources.store import Store, Table, keep_latest
from cinegrove.sources.tables import Source

FEATURES = Table("features", keep_latest("movie_id"))
FEATURE_NAMES = Table("feature_names")
FEATURE_VECTORS = Table("feature_vectors")


def get_or_build_features(
    store: Store,
    source: Source,
    options: FeatureOptions = FeatureOptions(),
    shared_aggregates: SharedAggregates | None = None,
) -> DataFrame:
    """Return the feature table, rebuilding it only if the source files or options have changed."""
    source_fingerprint = (
        f"{source.dialect}:{fingerprint_files(store.spark, source.paths)}"
    )
    cache_key = {"sources": source_fingerprint, **asdict(options)}
    return store.build_once(
        FEATURES,
        cache_key,
        lambda: build_feature_table(source.load(), options, shared_aggregates),
    )


def write_feature_matrix(store: Store, features: DataFrame) -> DataFrame:
    """Write the sparse vectors and their feature index, and return one row per vector entry."""
    index = feature_index(features)
    with store.transaction() as txn:
        index = Lookup(txn.replace(FEATURE_NAMES, index.table), index.is_small)
        vectors = txn.replace(FEATURE_VECTORS, to_sparse_vectors(features, index))
    entry = F.inline(F.arrays_zip("indices", "values")).alias(
        "feature_index", "feature_value"
    )
    entries = index.join(vectors.select("movie_id", "label", entry), "feature_index")
    return entries.select(
        "movie_id", "label", "feature_index", "feature", "feature_value"
    )


def get_or_create_splits(
    store: Store,
    table: Table,
    cache_key: dict,
    rounds: Iterable[int],
    generate_splits: Callable[[list[int]], DataFrame],
) -> DataFrame:
    """Return the splits for ``rounds``, generating only those not yet stored for ``cache_key``."""
    rounds = list(rounds)
    metadata = store.snapshot().notes.get(table.name, {})
    stored_rounds = metadata["rounds"] if metadata.get("recipe") == cache_key else []
    if missing_rounds := sorted(set(rounds) - set(stored_rounds)):
        with store.transaction() as txn:
            if not stored_rounds:
                txn.clear(table)
            txn.append(table, generate_splits(missing_rounds))
            txn.notes[table.name] = {
                "recipe": cache_key,
                "rounds": stored_rounds + missing_rounds,
            }
    return store.read(table).where(F.col("round_no").isin(rounds))
