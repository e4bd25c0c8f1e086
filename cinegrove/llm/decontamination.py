"""Benchmark contamination detection using the cosine similarity of weighted shingles.

A passage can only match an item if it contains shingles that carry much of the item's weight. An
index lookup on those shingles narrows each document to a few candidate spans. Within each span, the
exact cosine similarity is computed over an item-sized sliding window, one word at a time, so no
passage above the threshold is missed.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import (
    sizes_to_offsets,
    flat_map_text,
    map_text,
    enumerate_group_items,
    runs,
)
from cinegrove.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from cinegrove.operators.ranking import with_hash_slices, running_totals

_CHUNK_HITS = 1 << 19
_INDEX_BYTES_PER_TEXT_BYTE = 32
_ROUNDING_TOLERANCE = 1e-6
_PASSAGES_SCHEMA = (
    "ARRAY<STRUCT<start_byte BIGINT, end_byte BIGINT, similarity DOUBLE>>"
)
_CANDIDATE_SPAN_SCHEMA = (
    "item_id BIGINT, ours ARRAY<BIGINT>, theirs ARRAY<BIGINT>,"
    " starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class LeakOptions:
    """Matching and search options for benchmark leak detection.

    Attributes:
        threshold: Minimum cosine similarity between an item and a passage. A shingle's weight is
            its count divided by ``1 + log(items containing it)``, which downweights instructions
            repeated across many items.
        index_bytes: Approximate index size of each broadcast block of the benchmark. Each block
            requires one scan of the documents. This setting does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index_bytes: int = 64 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Find all passages in ``docs`` that match an item in ``benchmark`` (``item_id``, ``text``).

    Matching ignores ASCII case, ASCII punctuation and whitespace. In scripts without spaces, each
    character is a word. An item shorter than a shingle is treated as one shingle and matches
    wherever it appears in full, even if it is a single common word. Texts that are null or have no
    words never match, on either side. Benchmark items are deduplicated, but every document row is
    searched. Null IDs are preserved and other columns are ignored. If either input is empty, so is
    the result.

    A passage has the same word count as the item, or is the entire text if that is shorter. An
    item's passages are selected by descending similarity, then by position, skipping any that are
    at least half covered by those already selected. The search runs eagerly, and its result is
    persisted in the shared directory.

    Returns:
        ``doc_id``, ``item_id``, the UTF-8 ``start_byte`` and ``end_byte``, and ``similarity``.
    """
    texts = docs.select("doc_id", "text")

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        return pa.array(_split_words(batch).shingle_sets(options.shingle_words))

    with Scratch(docs.sparkSession) as scratch:
        items = scratch.store(_assign_blocks(benchmark, options))
        block_ids = sorted(
            row.block for row in items.select("block").distinct().collect()
        )
        if not block_ids:
            item_id = F.lit(None).cast("BIGINT")
            passages = F.lit(None).cast(_PASSAGES_SCHEMA)
            return texts.limit(0).select(
                "doc_id", item_id.alias("item_id"), F.inline(passages)
            )
        shingle = F.explode(
            map_text(items, compute_shingle_sets, "ARRAY<BIGINT>")
        ).alias("shingle")
        shingles = scratch.store(items.select("block", shingle))
        shared_counts = scratch.store(
            shingles.groupBy("shingle").count().where("count > 1")
        )

        def search_block(block_id: int) -> DataFrame:
            in_block = F.col("block") == block_id
            shingle_counts = (
                shingles.where(in_block).distinct().join(shared_counts, "shingle")
            )
            index = _build_index_on_executor(
                items.where(in_block), shingle_counts, options
            )
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            try:
                spans = flat_map_text(
                    texts,
                    lambda batch: broadcast_index.value.stretches(batch),
                    _CANDIDATE_SPAN_SCHEMA,
                )
                key_columns = {
                    "block": F.lit(block_id),
                    "stretch": F.monotonically_increasing_id(),
                }
                return scratch.store(spans.withColumns(key_columns))
            finally:
                broadcast_index.destroy()

        candidate_spans = reduce(DataFrame.union, map(search_block, block_ids))
        return scratch.result(
            _verify_candidates(candidate_spans, shared_counts, options.threshold)
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Summarize ``find_leaks`` per row of ``docs``; rows with the same ``doc_id`` share leaks.

    Returns ``doc_id``, ``contaminated``, the maximum ``similarity`` (0 if none) and ``leaks``.
    """
    leak = F.struct("start_byte", "end_byte", "item_id", "similarity")
    grouped = find_leaks(docs, benchmark, options).groupBy(
        F.col("doc_id").alias("leaking_id")
    )
    leaks_by_doc = grouped.agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    joined = docs.select("doc_id").join(
        leaks_by_doc, F.expr("doc_id <=> leaking_id"), "left"
    )
    return joined.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def _assign_blocks(benchmark: DataFrame, options: LeakOptions) -> DataFrame:
    """Deduplicate the benchmark items and assign each to a ``block`` by cumulative byte size."""
    block_bytes = max(1, options.index_bytes // _INDEX_BYTES_PER_TEXT_BYTE)
    unique_items = (
        benchmark.select("item_id", "text").where("text is not null").distinct()
    )
    sliced = with_hash_slices(
        unique_items.withColumn("hash", F.xxhash64("item_id", "text")), "hash"
    )
    totals = running_totals(
        sliced, ["hash", "item_id", "text"], {"bytes": F.octet_length("text")}
    )
    block = F.floor(F.col("bytes_before") / block_bytes).alias("block")
    return totals.select("item_id", "text", block)


def _build_index_on_executor(
    items: DataFrame, shingle_counts: DataFrame, options: LeakOptions
) -> "_Block":
    """Build the index for one block of items on an executor and collect it to the driver."""

    def build_index(block_items: pa.Table, block_counts: pa.Table) -> pa.Table:
        sorted_counts = block_counts.sort_by("shingle")
        weights = _ShingleWeights(
            sorted_counts["shingle"].to_numpy(), sorted_counts["count"].to_numpy()
        )
        return pa.table(
            {"pickled": [pickle.dumps(_Block(block_items, weights, options))]}
        )

    cogrouped = items.groupBy("block").cogroup(shingle_counts.groupBy("block"))
    return pickle.loads(
        cogrouped.applyInArrow(build_index, "pickled BINARY").collect()[0].pickled
    )


def _verify_candidates(
    candidate_spans: DataFrame, shared_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return the matching passages in candidate spans, using benchmark-wide shingle weights."""
    arrow_type = to_arrow_type(DataType.fromDDL(_PASSAGES_SCHEMA))

    def match_passages(*columns: pa.Array) -> pa.Array:
        matches = []
        for row in zip(*columns):
            shingles, item_counts, *span_arrays = (
                cell.values.to_numpy() for cell in row
            )
            matches.append(
                list(
                    _find_similar_passages(
                        *span_arrays, _ShingleWeights(shingles, item_counts), threshold
                    )
                )
            )
        return pa.array(matches, arrow_type)

    span_keys = ["block", "stretch"]
    shingles = candidate_spans.select(
        *span_keys, F.explode(F.array_union("ours", "theirs")).alias("shingle")
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("shingle", "count"))).alias(
        "uses"
    )
    counts_by_span = (
        shingles.join(shared_counts, "shingle").groupBy(span_keys).agg(sorted_counts)
    )
    shingle_counts = F.coalesce("uses", F.array())
    passages = F.arrow_udf(match_passages, _PASSAGES_SCHEMA)(
        shingle_counts["shingle"],
        shingle_counts["count"],
        "ours",
        "theirs",
        "starts",
        "ends",
    )
    # Candidate spans grow with the corpus, so use a sort-merge join rather than a broadcast.
    joined = candidate_spans.join(counts_by_span.hint("merge"), span_keys, "left")
    return joined.select("doc_id", "item_id", F.inline(passages))


@dataclass(frozen=True)
class _ShingleWeights:
    """Sorted shingles that occur in multiple items, with the number of items containing each."""

    shingles: np.ndarray
    uses: np.ndarray

    def of(self, query_shingles: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.log(_look_up(query_shingles, self.shingles, self.uses, 1)))


class _Block:
    """A shingle index for one block of benchmark items."""

    def __init__(
        self, items: pa.Table, weights: _ShingleWeights, options: LeakOptions
    ) -> None:
        self._item_ids = items["item_id"].to_pylist()
        words = _split_words(items["text"].combine_chunks())
        self._lengths = words.counts
        self._sizes = np.minimum(words.counts, options.shingle_words)
        hashes, bounds = words.shingles(
            words.bounds[:-1], words.counts, options.shingle_words
        )
        self._shingles = hashes.view(np.int64)
        self._bounds = bounds
        pairs = np.stack([enumerate_group_items(np.diff(bounds))[0], self._shingles])
        (item_indices, shingles), counts = np.unique(pairs, axis=1, return_counts=True)
        squared_weights = (counts * weights.of(shingles)) ** 2
        norm_fractions = (
            squared_weights / np.bincount(item_indices, squared_weights)[item_indices]
        )

        # By Cauchy-Schwarz, a matching passage contains shingles that make up at least threshold^2
        # of the item's squared norm. The most frequent shingles, up to half of that amount, are
        # left out of the index; the indexed shingles must supply the rest.
        self._least_share = options.threshold**2 / 2
        order = np.lexsort((weights.of(shingles), item_indices))
        cumulative = _prefix_sums(norm_fractions[order])
        indexed = order[
            cumulative[1:] - cumulative[item_indices.searchsorted(item_indices)]
            > self._least_share
        ]
        self._sought = {}
        for shingle_size in np.unique(self._sizes[item_indices]).tolist():
            selected = indexed[self._sizes[item_indices[indexed]] == shingle_size]
            self._sought[shingle_size] = (
                item_indices[selected],
                shingles[selected],
                norm_fractions[selected],
            )

    def stretches(self, texts: pa.Array) -> list[list]:
        """Return the candidate spans in ``texts`` as a list of columns.

        The columns are the text index, item ID, item shingles, span shingles, and the start and
        end byte offsets of the span's words.
        """
        words, rows = _split_words(texts), []
        for item_index, start, end in self._ranges(words):
            text_index = words.owners[start]
            shingle_size = self._sizes[item_index]
            item_shingles = self._shingles[
                self._bounds[item_index] : self._bounds[item_index + 1]
            ]
            span_shingles = words.run_hashes(
                np.arange(start, end - shingle_size + 1), shingle_size
            ).view(np.int64)
            byte_offsets = [
                words.starts[start:end],
                words.ends[start:end],
            ] - words.byte_bounds[text_index]
            rows.append(
                (
                    text_index,
                    self._item_ids[item_index],
                    item_shingles,
                    span_shingles,
                    *byte_offsets,
                )
            )
        return [[row[field] for row in rows] for field in range(6)]

    def _ranges(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start, end) word ranges, disjoint per item, that cover all matches."""
        hits = chain.from_iterable(
            self._hits(words, shingle_size) for shingle_size in self._sought
        )
        for item_indices, positions, norm_fractions in hits:
            text_indices = words.owners[positions]
            lengths = self._lengths[item_indices]
            starts = np.maximum(
                positions + self._sizes[item_indices] - lengths,
                words.bounds[text_indices],
            )
            ends = np.minimum(positions + lengths, words.bounds[text_indices + 1])
            is_boundary = (item_indices[1:] != item_indices[:-1]) | (
                starts[1:] >= ends[:-1]
            )
            first_hits = np.flatnonzero(np.append(True, is_boundary))
            last_hits = np.flatnonzero(np.append(is_boundary, True))
            is_candidate = (
                np.add.reduceat(norm_fractions, first_hits)
                >= self._least_share - _ROUNDING_TOLERANCE
            )
            first_hits = first_hits[is_candidate]
            last_hits = last_hits[is_candidate]
            yield from zip(
                item_indices[first_hits].tolist(),
                starts[first_hits].tolist(),
                ends[last_hits].tolist(),
            )

    def _hits(
        self, words: TokenizedTexts, shingle_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted index hits as (item index, word position, norm fraction), in item chunks."""
        item_indices, shingles, norm_fractions = self._sought[shingle_size]
        positions = np.arange(len(words.codes))
        positions = positions[
            positions + shingle_size <= words.bounds[1:].take(words.owners)
        ]
        hashes = words.run_hashes(positions, shingle_size).view(np.int64)
        hash_order = hashes.argsort()
        hashes = hashes.take(hash_order)
        hit_starts = hashes.searchsorted(shingles)
        hit_counts = hashes.searchsorted(shingles, "right") - hit_starts
        matched = np.flatnonzero(hit_counts)
        cumulative_hits = np.cumsum(np.bincount(item_indices, hit_counts))
        for chunk in runs(cumulative_hits[item_indices[matched]] // _CHUNK_HITS):
            entries, hit_offsets = enumerate_group_items(hit_counts[matched[chunk]])
            entries = matched[chunk][entries]
            hit_positions = positions[hash_order[hit_starts[entries] + hit_offsets]]
            order = np.lexsort((hit_positions, item_indices[entries]))
            yield item_indices[entries[order]], hit_positions[order], norm_fractions[
                entries[order]
            ]


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, split_unspaced=True)


def _find_similar_passages(
    item_shingles: np.ndarray,
    span_shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: _ShingleWeights,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield a span's matching passages, skipping any at least half covered by better matches."""
    similarities = _sliding_cosine_similarities(item_shingles, span_shingles, weights)
    length = len(starts) - len(similarities) + 1
    matches = np.flatnonzero(similarities >= threshold)
    covered = np.zeros(len(starts), bool)
    for position in matches[np.argsort(-similarities[matches], kind="stable")].tolist():
        if 2 * np.count_nonzero(covered[position : position + length]) < length:
            covered[position : position + length] = True
            yield starts[position], ends[position + length - 1], similarities[position]


def _sliding_cosine_similarities(
    item_shingles: np.ndarray, span_shingles: np.ndarray, weights: _ShingleWeights
) -> np.ndarray:
    """Score an item against each item-sized window of a span, or the whole span if shorter."""
    window_size = min(len(item_shingles), len(span_shingles))
    unique_shingles, counts = np.unique(item_shingles, return_counts=True)
    item_squared_norm = np.sum((counts * weights.of(unique_shingles)) ** 2)
    squared_weights = weights.of(span_shingles) ** 2
    dot_prefix_sums = _prefix_sums(
        squared_weights * _look_up(span_shingles, unique_shingles, counts, 0)
    )
    # Adding or removing a shingle with n duplicates in the window changes its squared count
    # by 2n + 1.
    added, removed = (
        _prefix_sums(squared_weights * (2 * n + 1))
        for n in _count_window_repeats(span_shingles, window_size)
    )
    norms = np.sqrt((added[window_size:] - removed[:-window_size]) * item_squared_norm)
    return (
        ((dot_prefix_sums[window_size:] - dot_prefix_sums[:-window_size]) / norms)
        .astype(float)
        .round(12)
    )


def _count_window_repeats(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each value's duplicates fewer than ``window_size`` positions before and after it."""
    keys = np.sort(values).searchsorted(values) * (
        len(values) + window_size
    ) + np.arange(len(values))
    low, rank, high = np.sort(keys).searchsorted(
        [keys - window_size + 1, keys, keys + window_size]
    )
    return rank - low, high - rank - 1


def _look_up(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query in the sorted ``keys``, returning its value or ``default`` if missing."""
    if not len(keys):
        return np.full(len(queries), default)
    positions = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[positions] == queries, values[positions], default)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums starting at 0, in extended precision to keep differences accurate."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.longdouble)])
