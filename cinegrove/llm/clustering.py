"""Clustering of similar text spans, using shared hash keys to generate candidates.

Document-level and paragraph-level near-deduplication use different spans and keys, but share the
remaining steps:

1. Spans with identical shingles are collapsed into one node, so exact duplicates add no more work.
2. An inverted index on the keys yields candidate pairs and their overlap. Only short posting lists
   are expanded into pairs. Nodes that could match through long posting lists alone are flagged
   ``is_crowded`` and handled by the exact method in ``jaccard`` instead.
3. Shingle sets are built for candidates only, and are used to verify each edge.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.llm.jaccard import SimilarityOptions, cluster_similar_sets
from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import map_text
from cinegrove.llm.words import WHITESPACE, TokenizedTexts

MAX_POSTING_LIST_SIZE = 8
TEXT_KEY = ["doc_id", "version"]


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``version`` hash to distinguish texts with the same ID."""
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


def with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's ``text`` (``start_byte`` to ``end_byte``), one row per matching text row."""
    start = F.col("start_byte")
    end = F.col("end_byte")
    span_text = F.substring(F.col("text").cast("binary"), start + 1, end - start).cast(
        "string"
    )
    return spans.hint("merge").join(texts, TEXT_KEY).withColumn("text", span_text)


def find_cluster_first_ids(
    scratch: Scratch,
    texts: DataFrame,
    spans: DataFrame,
    similarity: SimilarityOptions,
    min_overlap: Column,
    candidate_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Map each ``digest`` in a multi-document cluster to its smallest ``doc_id`` (``first_id``).

    Args:
        texts: The output of ``select_versioned_texts``.
        spans: ``doc_id``, ``version``, ``start_byte``, ``end_byte``, a ``digest`` shared only by
            spans with identical shingles, and distinct ``keys``.
        min_overlap: Minimum number of ``keys`` a span must share with a candidate.
        candidate_filter: Optional additional predicate on the keys of a candidate pair.
    """
    first_span = F.min(F.struct(*TEXT_KEY, "start_byte", "end_byte", "keys")).alias(
        "first"
    )
    unique_spans = spans.groupBy("digest").agg(
        first_span, F.max("doc_id").alias("last_id")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    nodes = scratch.store(unique_spans.select(node_id, "digest", "last_id", "first.*"))

    postings = _shared_postings(scratch, nodes, min_overlap)
    candidates = _find_candidate_pairs(postings)
    if candidate_filter:
        node_keys = nodes.select("node", "keys")
        pairs_with_keys = candidates.join(node_keys, "node").join(
            node_keys.toDF("other", "other_keys"), "other"
        )
        candidates = pairs_with_keys.where(
            candidate_filter(F.col("keys"), F.col("other_keys"))
        )
    candidates = scratch.store(candidates.select("node", "other"))

    paired_nodes = candidates.select(F.explode(F.array("node", "other")), F.lit(False))
    hot_key_nodes = postings.where("lacking <= 0").select(
        "node", F.lit(True).alias("is_crowded")
    )
    nodes_to_verify = (
        hot_key_nodes.union(paired_nodes)
        .groupBy("node")
        .agg(F.max("is_crowded").alias("is_crowded"))
    )
    shingle_sets = scratch.store(
        _build_shingle_sets(texts, nodes.join(nodes_to_verify, "node"), similarity)
    )
    components = cluster_similar_sets(scratch, shingle_sets, candidates, similarity)

    members = nodes.select("node", "digest", "doc_id", "last_id").join(
        components, "node", "left"
    )
    duplicates = members.where("component is not null or doc_id < last_id")
    duplicates = scratch.store(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = duplicates.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    first_ids = scratch.store(clusters.where("first_id < last_id").drop("last_id"))
    return duplicates.join(first_ids, "component").select("digest", "first_id")


def _shared_postings(
    scratch: Scratch, nodes: DataFrame, min_overlap: Column
) -> DataFrame:
    """Return the postings of shared keys, for nodes that have at least ``min_overlap`` of them.

    ``lacking`` is the overlap a node still needs after counting all of its long posting lists.
    """
    postings = nodes.select(
        "node", min_overlap.alias("needed"), F.explode("keys").alias("key")
    )
    key_counts = scratch.store(postings.groupBy("key").count().where("count > 1"))
    node_window = Window.partitionBy("node")
    shared_postings = postings.join(key_counts, "key").withColumns(
        {
            "shared": F.count("*").over(node_window),
            "lacking": F.col("needed")
            - F.count_if(F.col("count") > MAX_POSTING_LIST_SIZE).over(node_window),
        }
    )
    return scratch.store(
        shared_postings.where("shared >= needed").select(
            "key", "count", "node", "lacking"
        )
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("node", "lacking"))).alias("members")
    posting_lists = (
        postings.where(F.col("count") <= MAX_POSTING_LIST_SIZE)
        .groupBy("key")
        .agg(members)
    )
    distinct_lists = posting_lists.groupBy("members").count()
    exploded = distinct_lists.select("*", F.posexplode("members").alias("place", "one"))
    pairs = exploded.select(
        "one", "count", F.explode(F.slice("members", 1, "place")).alias("earlier")
    )
    overlaps = pairs.groupBy(
        F.col("one.node").alias("node"),
        F.col("earlier.node").alias("other"),
        F.greatest("one.lacking", "earlier.lacking").alias("lacking"),
    ).agg(F.sum("count").alias("overlap"))
    return overlaps.where("lacking > 0 and overlap >= lacking")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    def compute_shingle_sets(spans: pa.Array) -> pa.Array:
        return pa.array(
            TokenizedTexts(spans, WHITESPACE).shingle_sets(similarity.shingle_words)
        )

    unique_spans = (
        with_span_text(nodes, texts)
        .select(*TEXT_KEY, "node", "is_crowded", "text")
        .distinct()
    )
    shingles = map_text(unique_spans, compute_shingle_sets, "ARRAY<BIGINT>")
    return unique_spans.select("node", "is_crowded", shingles.alias("shingles"))
