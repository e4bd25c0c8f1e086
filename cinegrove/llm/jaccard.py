"""Exact Jaccard similarity: pair verification and clustering without an all-pairs comparison.

Among thousands of variants of one text, nearly any two share a hash bucket. Sets in such hot
buckets are linked by prefix filtering (Bayardo et al., 2007; Xiao et al., 2008). With shingles
ordered from rare to frequent, two similar sets share one early enough that both suffix lengths
(``reach``, the number of shingles from that position on) cover the required overlap. Every set with
a given shingle in its prefix is first compared with a single leader. Further pairs are generated
only for sets still outside the leader's component, and only if they pass the length, positional and
parity bitmap filters (Sandes et al., 2020). These bounds are exact, so no edge that affects a
connected component is lost.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinegrove.llm.components import connected_components
from cinegrove.llm.scratch import Scratch

PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityOptions:
    """Texts match if the Jaccard similarity of their word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap and set sizes meet the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        union_size = size.cast("long") + other_size - overlap
        return denominator * overlap.cast("long") >= numerator * union_size


def cluster_similar_sets(
    scratch: Scratch,
    sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityOptions,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge.

    Args:
        sets: ``node``, its distinct ``shingles``, and ``is_crowded``, which flags nodes in hot
            buckets. All edges among the flagged nodes are found here.
        candidates: Additional pairs to verify, as ``node`` and ``other``.
    """
    prefix_index = _build_prefix_index(scratch, sets.where("is_crowded"), similarity)
    leader_pairs = (
        prefix_index.where("node != leader").select("node", "leader").distinct()
    )
    edges = _verified(candidates.union(leader_pairs), sets, similarity)
    components = connected_components(scratch, edges)
    unresolved = scratch.store(
        _find_unresolved_pairs(scratch, prefix_index, components, similarity)
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        scratch, components.union(_verified(unresolved, sets, similarity))
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    # Join on the leader last, when its many rows are large enough for the skew join to split them.
    shingle_sets = sets.select("node", "shingles")
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "others"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = similarity.is_reached(overlap, F.size("shingles"), F.size("others"))
    return joined.where(is_similar).select("node", "other")


def _build_prefix_index(
    scratch: Scratch, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Index sets by shared prefix shingle, with each shingle's most typical set as its leader."""
    size = F.size("shingles").alias("size")
    key = F.explode("shingles").alias("key")
    exploded = sets.select("node", size, key)
    shared_keys = scratch.store(exploded.groupBy("key").count().where("count > 1"))
    node_window = Window.partitionBy("node")
    ranked = exploded.join(shared_keys, "key").withColumns(
        {
            "reach": F.row_number().over(node_window.orderBy(F.desc("count"), "key")),
            "typicality": F.sum("count").over(node_window) / F.col("size"),
            "bitmap": _parity_bitmap(node_window),
        }
    )
    in_prefix = similarity.is_reached(F.col("reach"), F.col("size"), F.col("reach"))
    entries = scratch.store(ranked.where(in_prefix))
    leader = F.max(F.struct("typicality", "node"))["node"].alias("leader")
    leaders = scratch.store(entries.groupBy("key").agg(leader))
    return scratch.store(entries.drop("count", "typicality").join(leaders, "key"))


def _find_unresolved_pairs(
    scratch: Scratch,
    prefix_index: DataFrame,
    components: DataFrame,
    similarity: SimilarityOptions,
) -> DataFrame:
    """Generate the remaining candidate pairs for sets outside their leader's component."""
    assigned = prefix_index.join(components, "node", "left")
    assigned = assigned.join(
        components.toDF("leader", "main"), "leader", "left"
    ).withColumns(
        {
            "component": F.coalesce("component", "node"),
            "main": F.coalesce("main", "leader"),
        }
    )
    assigned = scratch.store(assigned.where("node != leader"))
    unresolved = assigned.where("component != main").drop("leader", "main")
    join_keys = ["key", "other_size", "other_reach"]
    others = assigned.select(
        "key", "size", "reach", "node", "component", "main", "bitmap"
    ).toDF(*join_keys, "other", "other_component", "main", "other_bitmap")
    # Distinct sizes and suffix lengths per key are bounded by text length, not by the set count.
    compatible = unresolved.join(others.select(*join_keys).distinct(), "key").where(
        similarity.is_reached(
            F.least("reach", "other_reach"), F.col("size"), F.col("other_size")
        )
    )
    pairs = compatible.join(others, join_keys).where(
        "other_component = main or other_component < component"
    )
    max_overlap = _overlap_upper_bound(F.col("bitmap"), F.col("other_bitmap"))
    candidates = pairs.where(
        similarity.is_reached(max_overlap, F.col("size"), F.col("other_size"))
    )
    return candidates.select("node", "other").distinct()


def _parity_bitmap(node_window: WindowSpec) -> Column:
    """Return the count and XOR bitmap of the shingles that a set shares with any other set."""
    word = F.pmod(F.shiftright("key", 6), PARITY_WORDS)
    bit = F.expr("shiftleft(1L, int(key & 63))")
    words = [
        F.bit_xor(F.when(word == n, bit).otherwise(0)).over(node_window)
        for n in range(PARITY_WORDS)
    ]
    return F.struct(
        F.count("*").over(node_window).alias("shingles"), F.array(*words).alias("words")
    )


def _overlap_upper_bound(bitmap: Column, other: Column) -> Column:
    """Return an upper bound on overlap: each differing bit implies a shingle in only one set."""
    xor_words = (
        bitmap["words"][n].bitwiseXOR(other["words"][n]) for n in range(PARITY_WORDS)
    )
    return F.shiftright(
        bitmap["shingles"] + other["shingles"] - sum(map(F.bit_count, xor_words)), 1
    )
