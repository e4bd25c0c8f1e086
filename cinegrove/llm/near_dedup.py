"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

A sketch is the ``k`` smallest values of one hash function over a document's shingles. An inverted
index on these values finds the documents whose sketches overlap. The ``k`` smallest values across
two sketches are a uniform sample of the union of both shingle sets, so the fraction present in both
estimates the Jaccard similarity. Pairs whose estimate is far below the threshold are pruned, and
the rest are verified on their full sets.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.llm.clustering import find_cluster_first_ids, select_versioned_texts
from cinegrove.llm.jaccard import SimilarityOptions
from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import flat_map_text
from cinegrove.llm.words import WHITESPACE, TokenizedTexts

_SKETCH_SCHEMA = "n_shingles BIGINT, end_byte INT, digest BINARY, keys ARRAY<BIGINT>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    sketch_size: int = 64,
    miss_probability: float = 1e-9,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate pairs.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. A text that is null or has no words never matches. Neither does a
    row with a null ``doc_id``, whose ``component_id`` is null. Each input row produces one output
    row, so identical rows are either all kept or all dropped. Other columns are ignored, and empty
    input gives empty output.

    Args:
        miss_probability: Maximum false negative rate of the sketches for a pair exactly at the
            threshold.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``.
    """
    min_overlap = min_sketch_overlap(
        sketch_size, similarity.threshold, miss_probability
    )

    def compute_sketches(texts: pa.Array) -> tuple:
        words = TokenizedTexts(texts, WHITESPACE)
        shingle_sets = words.shingle_sets(similarity.shingle_words)
        sizes = list(map(len, shingle_sets))
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        sketches = [shingles[:sketch_size] for shingles in shingle_sets]
        return (
            np.arange(len(texts)),
            sizes,
            np.diff(words.byte_bounds),
            digests,
            sketches,
        )

    def required_overlap(sketch: Column) -> Column:
        return F.ceil(F.size(sketch) * min_overlap / sketch_size).cast("int")

    def passes_sketch_filter(left: Column, right: Column) -> Column:
        union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, sketch_size)
        shared_hashes = F.array_intersect(union_sketch, F.array_intersect(left, right))
        return F.size(shared_hashes) >= required_overlap(union_sketch)

    texts = select_versioned_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(flat_map_text(texts, compute_sketches, _SKETCH_SCHEMA))
        is_eligible = F.expr("n_shingles > 0 and doc_id is not null")
        spans = sketches.where(is_eligible).withColumn("start_byte", F.lit(0))
        first_ids = find_cluster_first_ids(
            scratch,
            texts,
            spans,
            similarity,
            required_overlap(F.col("keys")),
            passes_sketch_filter,
        )
        component_id = F.coalesce(F.when(is_eligible, F.col("first_id")), "doc_id")
        clustered = sketches.join(first_ids, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return scratch.result(clustered)


def min_sketch_overlap(
    sketch_size: int, threshold: float, miss_probability: float
) -> int:
    """Return the union sketch overlap that similar pairs miss with at most ``miss_probability``."""
    binomial_pmf = (
        math.comb(sketch_size, n) * threshold**n * (1 - threshold) ** (sketch_size - n)
        for n in range(sketch_size)
    )
    min_overlap = sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf))
    if not min_overlap:
        raise ValueError(
            f"{sketch_size} values are too few for a threshold of {threshold}"
        )
    return min_overlap
