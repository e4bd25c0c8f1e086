"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, word stems, bigrams and skip-bigrams. Each feature has its own
learning rate, and L1 regularization keeps nearly all weights at exactly zero, so the model sent to
the executors has only a few thousand weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrove.llm.tasks import (
    repartition_evenly,
    map_text,
    ship_package,
    iter_batch_slices,
)
from cinegrove.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    hash_strings,
    mix64,
    sorted_unique,
)
from cinegrove.operators.lookup import Lookup

STEM_BYTES = 5
PAIR_DISTANCES = (1, 2)
PRIOR_DOCUMENTS = 4
MAX_WEIGHTS = 4_000_000

_BIAS_FEATURE = -1


@dataclass(frozen=True)
class FtrlOptions:
    """Hyperparameters for FTRL training.

    Attributes:
        rows_per_class: Maximum number of documents sampled per class, selected by hash.
        rows_per_task: Approximate rows per training partition. The partition models are averaged.
        alpha, beta: The per-feature learning rate is ``alpha / (beta + norm of past gradients)``.
        l1, l2: Regularization strengths.
    """

    rows_per_class: int = 8000
    rows_per_task: int = 4000
    epochs: int = 10
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model holding feature hashes, their nonzero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being toxic."""
        text_indices, features = _extract_features(texts)
        weight_indices = pc.index_in(pa.array(features), pa.array(self.features))
        text_indices = text_indices[
            weight_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        packed_pairs = sorted_unique(
            text_indices << 32 | weight_indices.drop_null().to_numpy()
        )
        weight_sums = np.bincount(
            packed_pairs >> 32, self.weights[packed_pairs & 0xFFFFFFFF], len(texts)
        )
        return pa.array(_sigmoid(weight_sums + self.bias))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, options: FtrlOptions = FtrlOptions()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null labels and labels with no matching document are ignored. If a document has several labels,
    the maximum is used. Documents are deduplicated by ``doc_id``, keeping the text that sorts last,
    so duplicates cannot inflate the sample. Null text is treated as empty. With no labels, the
    model scores every text as 0.5.
    """
    ship_package(docs.sparkSession)
    labels_by_doc = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    matched_labels = labels_by_doc.agg(F.max("toxic").alias("toxic")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    shuffled = matched_labels.orderBy(F.xxhash64("doc_id"))
    non_toxic, toxic = (
        shuffled.where(f"toxic = {y}").limit(options.rows_per_class) for y in (0, 1)
    )
    sampled_labels = Lookup.of(non_toxic.union(toxic))
    num_partitions = max(
        1, math.ceil(sampled_labels.table.count() / options.rows_per_task)
    )
    labeled_docs = sampled_labels.join(docs.select("doc_id", "text"), "doc_id")
    examples = labeled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def train_partition(partition: pa.Table) -> pa.Table:
        model = _train(partition.sort_by("doc_id"), options)
        features = np.append(model.features.astype(np.int64), _BIAS_FEATURE)
        return pa.table(
            {"feature": features, "weight": np.append(model.weights, model.bias)}
        )

    partitions = repartition_evenly(
        examples, F.xxhash64("doc_id"), num_partitions
    ).groupBy("_share")
    partition_weights = partitions.applyInArrow(
        train_partition, "feature BIGINT, weight DOUBLE"
    )
    mean_weights = partition_weights.groupBy("feature").agg(
        (F.sum("weight") / num_partitions).alias("weight")
    )
    model = mean_weights.limit(MAX_WEIGHTS + 1).toArrow()
    if len(model) > MAX_WEIGHTS:
        raise ValueError(
            f"over {MAX_WEIGHTS} weights are too many to broadcast; raise l1"
        )
    features = model["feature"].to_numpy()
    weights = model["weight"].to_numpy()
    is_bias = features == _BIAS_FEATURE
    bias = float(weights[is_bias].sum())
    return ToxicityModel(features[~is_bias].astype(np.uint32), weights[~is_bias], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``).

    Scoring uses only ``text``, without truncation, and preserves row order. Null or empty text is
    scored using only the intercept.
    """
    score = map_text(docs, model.score, "DOUBLE")
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of each feature occurrence."""
    words = TokenizedTexts(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    stem_hashes = mix64(
        hash_strings(pc.binary_slice(words.vocabulary, 0, STEM_BYTES))
    ).take(words.codes)
    text_indices = [words.owners, words.owners]
    hashes = [words.hashes, stem_hashes]
    for distance in PAIR_DISTANCES:
        is_same_text = words.owners[distance:] == words.owners[:-distance]
        pair_hashes = (
            words.hashes[:-distance] * np.uint64(2 * distance + 1)
            + words.hashes[distance:]
        )
        text_indices.append(words.owners[distance:][is_same_text])
        hashes.append(mix64(pair_hashes[is_same_text]))
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 32).astype(
        np.uint32
    )


def _build_feature_sets(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary of features found in at least two texts, and each text's indices."""
    feature_sets = []
    for batch_slice in iter_batch_slices(texts):
        text_indices, features = _extract_features(texts[batch_slice])
        packed_pairs = sorted_unique(text_indices << 32 | features)
        split_points = packed_pairs.searchsorted(
            np.arange(1, len(texts[batch_slice])) << 32
        )
        feature_sets += np.split(packed_pairs.astype(np.uint32), split_points)
    all_features = np.concatenate(feature_sets)
    all_features.sort()
    vocabulary = sorted_unique(all_features[1:][all_features[1:] == all_features[:-1]])
    for i, features in enumerate(feature_sets):
        indices = vocabulary.searchsorted(features).astype(np.int32)
        feature_sets[i] = indices[vocabulary.searchsorted(features, "right") > indices]
    return vocabulary, feature_sets


def _compute_feature_scales(
    feature_sets: list[np.ndarray], labels: np.ndarray, feature_count: int
) -> np.ndarray:
    """Scale each feature from 0 to 1 by how far its smoothed toxic rate exceeds the base rate.

    This scaling (based on Wang and Manning, 2012) prevents a few abusive words from being
    outweighed by thousands of neutral features, regardless of text length.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    doc_counts = np.zeros((2, feature_count))
    for indices, label in zip(feature_sets, labels):
        doc_counts[label, indices] += 1
    toxic_rate = (doc_counts[1] + PRIOR_DOCUMENTS * base_rate) / (
        doc_counts.sum(axis=0) + PRIOR_DOCUMENTS
    )
    return ((toxic_rate - base_rate) / (1 - base_rate)).clip(0) ** 2


def _train(examples: pa.Table, options: FtrlOptions) -> ToxicityModel:
    labels = examples["toxic"].to_numpy()
    features, feature_sets = _build_feature_sets(examples["text"].combine_chunks())
    # Model the intercept as an extra feature that is present in every text.
    scales = np.append(_compute_feature_scales(feature_sets, labels, len(features)), 1)
    feature_sets = [
        np.append(indices[scales[indices] > 0], len(features))
        for indices in feature_sets
    ]
    grad_sums, grad_norms = np.zeros((2, len(scales)))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = grad_sums[indices] - grad_sums[indices].clip(
            -options.l1, options.l1
        )
        return -soft_thresholded / (
            (options.beta + grad_norms[indices]) / options.alpha + options.l2
        )

    for epoch in range(options.epochs):
        for row in np.random.default_rng(epoch).permutation(len(feature_sets)):
            indices, weights = feature_sets[row], compute_weights(feature_sets[row])
            gradient = (
                _sigmoid(np.sum(weights * scales[indices])) - labels[row]
            ) * scales[indices]
            new_norms = np.sqrt(grad_norms[indices] ** 2 + gradient**2)
            grad_sums[indices] += (
                gradient - (new_norms - grad_norms[indices]) / options.alpha * weights
            )
            grad_norms[indices] = new_norms

    weights = compute_weights(slice(None)) * scales
    is_nonzero = weights[:-1] != 0
    return ToxicityModel(features[is_nonzero], weights[:-1][is_nonzero], weights[-1])
