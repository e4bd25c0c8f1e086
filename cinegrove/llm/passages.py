"""Cross-document passage deduplication using MinHash LSH over paragraphs.

Paragraphs that match in any band of their MinHash signatures are verified by exact Jaccard
similarity and clustered. Each cluster is kept in its first document and removed from all others.

Paragraph matching misses passages embedded in a longer paragraph or spread over short lines. To
catch these, every window of ``sure_words`` words is also treated as a paragraph with a single
MinHash value: the minimum hash of its ``min_words``-word n-grams. Adjacent windows usually select
the same n-gram, so these *anchors* are sparse (winnowing; Schleimer et al., 2003), and identical
windows always share one.

Anchors may not reach a passage's boundaries. The windows that select an anchor form its *zone*.
Where a zone extends beyond the matched spans, its windows are compared individually.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.llm.clustering import (
    TEXT_KEY,
    find_cluster_first_ids,
    select_versioned_texts,
    with_span_text,
)
from cinegrove.llm.jaccard import SimilarityOptions
from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import flat_map_text, to_list_array
from cinegrove.llm.words import WHITESPACE, TokenizedTexts, mix64, sorted_unique

MAX_SIGNATURE_LENGTH = 64

_SPAN_SCHEMA = "start_byte INT, end_byte INT"
_NGRAM_SCHEMA = f"{_SPAN_SCHEMA}, hash BIGINT, second_hash INT"
_NGRAM_KEY = ["hash", "second_hash"]
_DUPLICATE_SPAN_COLUMNS = [*TEXT_KEY, "start_byte", "end_byte", "first_id"]


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and the largest rows per band that reach ``recall`` at ``threshold``."""
    for rows_per_band in range(MAX_SIGNATURE_LENGTH, 0, -1):
        band_miss_prob = max(1 - threshold**rows_per_band, 1e-300)
        if band_miss_prob ** (MAX_SIGNATURE_LENGTH // rows_per_band) <= 1 - recall:
            return math.ceil(math.log(1 - recall, band_miss_prob)), rows_per_band
    raise ValueError(
        f"{MAX_SIGNATURE_LENGTH} hashes cannot reach a recall of {recall} at {threshold}"
    )


def find_duplicate_passages(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    recall: float = 0.999,
    min_words: int = 32,
    sure_words: int = 50,
) -> DataFrame:
    """Find text spans that already occur in a document with a lower ``doc_id``.

    Each line is a paragraph. Words are split on ASCII whitespace, with A-Z lowercased. Duplicates
    confined to one document, or to rows with the same ``doc_id``, are not reported. Rows without
    text or ``doc_id`` produce no spans. Other columns are ignored, and empty input gives an empty
    result.

    Args:
        recall: Probability of detecting a paragraph pair exactly at the similarity threshold.
        min_words: Shorter paragraphs and duplicates, such as headings, are never reported.
        sure_words: Exact duplicates of at least this many words are always reported in full,
            regardless of position. Shorter ones may be partially reported or missed.

    Returns:
        One row per non-overlapping span, with ``doc_id``, the text ``version``, the UTF-8 offsets
        ``start_byte`` and ``end_byte``, and ``first_id``, the earliest document containing any
        part of the span.
    """
    if not 0 < min_words <= sure_words:
        raise ValueError("min_words must be from 1 to sure_words")
    num_bands, rows_per_band = tune_bands(similarity.threshold, recall)
    texts = select_versioned_texts(docs).where("doc_id is not null")
    with Scratch(docs.sparkSession) as scratch:
        paragraphs = flat_map_text(
            texts,
            lambda batch: _extract_paragraphs(
                batch, min_words, similarity.shingle_words, num_bands, rows_per_band
            ),
            f"{_SPAN_SCHEMA}, digest BINARY, keys ARRAY<BIGINT>",
        )
        paragraphs = scratch.store(paragraphs)
        first_ids = find_cluster_first_ids(
            scratch, texts, paragraphs, similarity, min_overlap=F.lit(1)
        )
        paragraph_matches = scratch.store(
            paragraphs.join(first_ids, "digest").select(*_DUPLICATE_SPAN_COLUMNS)
        )

        anchors = flat_map_text(
            texts,
            lambda batch: _extract_anchors(batch, min_words, sure_words),
            f"{_NGRAM_SCHEMA}, margin_before INT, margin_after INT, zone_hash INT",
        )
        anchors = _find_shared_ngrams(scratch, anchors)
        duplicates = anchors.unionByName(
            paragraph_matches, allowMissingColumns=True
        ).where("doc_id > first_id")

        zones = _select_candidate_zones(
            scratch, anchors, scratch.store(_find_uncovered_anchors(duplicates))
        )
        boundary_spans = _find_shared_ngrams(
            scratch, _extract_zone_windows(zones, texts, sure_words)
        )
        boundary_spans = boundary_spans.where("doc_id > first_id").select(
            *_DUPLICATE_SPAN_COLUMNS
        )
        return scratch.result(
            _merge_spans(
                duplicates.select(*_DUPLICATE_SPAN_COLUMNS).union(boundary_spans)
            )
        )


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ``find_duplicate_passages`` spans from ``text``, keeping surrounding whitespace.

    All rows and columns are preserved, and null text stays null. Adds ``removed_spans`` and
    ``removed_chars``, replacing any existing columns with those names.
    """
    span = F.struct("start_byte", "end_byte", "first_id")
    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    base_df = docs.drop("removed_spans", "removed_chars")
    keyed_df = base_df.select(
        "doc_id", F.hash("text").alias("version"), F.struct("*").alias("row")
    )
    text_bytes = F.col("row.text").cast("binary")
    row_spans = F.col("spans")
    retained_segments = F.zip_with(
        F.array_prepend(row_spans["end_byte"], 0),
        F.array_append(row_spans["start_byte"], F.length("data")),
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    cleaned_text = F.coalesce(F.array_join(retained_segments, ""), "row.text")
    joined_df = keyed_df.join(spans_by_text.hint("merge"), TEXT_KEY, "left")
    cleaned_df = joined_df.withColumn("data", text_bytes).withColumn(
        "text", cleaned_text
    )
    return cleaned_df.select(
        *(
            "text" if name == "text" else F.col("row")[name].alias(name)
            for name in base_df.columns
        ),
        F.coalesce("spans", F.array()).alias("removed_spans"),
        F.coalesce(F.length("row.text") - F.length("text"), F.lit(0)).alias(
            "removed_chars"
        ),
    )


def _extract_paragraphs(
    texts: pa.Array,
    min_words: int,
    shingle_words: int,
    num_bands: int,
    rows_per_band: int,
) -> tuple:
    """Return the span, word digest and LSH band keys of each line with at least ``min_words`` words."""
    words = TokenizedTexts(texts, WHITESPACE)
    line_starts = words.starts.searchsorted(np.flatnonzero(words.data == ord("\n")))
    line_offsets = sorted_unique(np.concatenate([words.bounds, line_starts]))
    has_min_words = np.diff(line_offsets) >= min_words
    word_starts = line_offsets[:-1][has_min_words]
    lengths = np.diff(line_offsets)[has_min_words]
    digests = [
        xxhash.xxh3_128_digest(words.hashes[start:end])
        for start, end in pairwise(line_offsets.tolist())
        if end - start >= min_words
    ]

    shingles, shingle_offsets = words.shingles(word_starts, lengths, shingle_words)
    shingles = shingles.astype(np.uint32)
    # Multiplying by an odd number permutes the hashes; each permutation yields one MinHash value.
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None], len(word_starts)
    )
    for i, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(shingles * multiplier, shingle_offsets[:-1])
        keys[i // rows_per_band] = mix64(keys[i // rows_per_band] ^ minhashes)
    band_keys = to_list_array(
        keys.T.ravel().view(np.int64), np.arange(len(word_starts) + 1) * num_bands
    )
    return *_locate_spans(words, word_starts, lengths), digests, band_keys


def _extract_anchors(texts: pa.Array, min_words: int, sure_words: int) -> tuple:
    """Return each anchor's span and hashes, plus its zone's byte margins and hash."""
    words = TokenizedTexts(texts, WHITESPACE)
    remaining_words = _count_remaining_words(words)
    word_starts = np.flatnonzero(remaining_words >= min_words)
    hashes = words.run_hashes(word_starts, min_words)
    # An n-gram is an anchor if it has the minimum hash in any window that contains it.
    ngrams_per_window = sure_words - min_words + 1
    min_hashes = _sliding_reduce(np.minimum, hashes, ngrams_per_window) * (
        remaining_words[word_starts] >= sure_words
    )
    anchors = np.flatnonzero(
        _sliding_reduce(np.maximum, min_hashes[::-1], ngrams_per_window)[::-1] == hashes
    )

    first_window = anchors
    last_window = np.zeros_like(anchors)
    for offset in range(ngrams_per_window):
        windows = np.maximum(anchors - offset, 0)
        selects_anchor = min_hashes[windows] == hashes[anchors]
        first_window = np.where(selects_anchor, windows, first_window)
        last_window = np.maximum(last_window, windows * selects_anchor)
    zones = word_starts[first_window], last_window - first_window + sure_words
    _, zone_starts, zone_ends = _locate_spans(words, *zones)
    text_indices, starts, ends, *keys = _hash_ngrams(
        words, word_starts[anchors], min_words
    )
    zone_hashes = words.run_hashes(*zones).astype(np.int32)
    return (
        text_indices,
        starts,
        ends,
        *keys,
        starts - zone_starts,
        zone_ends - ends,
        zone_hashes,
    )


def _extract_windows(texts: pa.Array, window_size: int) -> tuple:
    """Return the span and hashes of every window of ``window_size`` words."""
    words = TokenizedTexts(texts, WHITESPACE)
    return _hash_ngrams(
        words, np.flatnonzero(_count_remaining_words(words) >= window_size), window_size
    )


def _hash_ngrams(
    words: TokenizedTexts, word_starts: np.ndarray, ngram_size: int
) -> tuple:
    """Return each n-gram's span and two hashes totaling 96 bits."""
    hashes = words.run_hashes(word_starts, ngram_size).view(np.int64)
    second_hashes = words.run_hashes(word_starts, ngram_size // 2).astype(np.int32)
    return *_locate_spans(words, word_starts, ngram_size), hashes, second_hashes


def _count_remaining_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return words.bounds[words.owners + 1] - np.arange(len(words.codes))


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each value with the next ``window_size - 1``, doubling the covered range at each step."""
    result, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        result[:-step] = reducer(result[:-step], result[step:])
        covered += step
    return result


def _locate_spans(
    words: TokenizedTexts, word_starts: np.ndarray, lengths: np.ndarray | int
) -> tuple:
    """Return each word range's text index and its start and end byte offsets within that text."""
    text_indices = words.owners[word_starts]
    text_offsets = words.byte_bounds[text_indices]
    return (
        text_indices,
        words.starts[word_starts] - text_offsets,
        words.ends[word_starts + lengths - 1] - text_offsets,
    )


def _find_shared_ngrams(scratch: Scratch, ngrams: DataFrame) -> DataFrame:
    """Materialize the n-grams found in multiple documents, with the lowest ``doc_id`` as ``first_id``."""
    # Most n-grams are unique, so delete the full table as soon as the shared ones are known.
    with Scratch(scratch.spark) as inner_scratch:
        ngrams = inner_scratch.store(ngrams)
        doc_id_ranges = ngrams.groupBy(*_NGRAM_KEY).agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        shared_keys = inner_scratch.store(
            doc_id_ranges.where("first_id < last_id").drop("last_id")
        )
        return scratch.store(ngrams.join(shared_keys, _NGRAM_KEY))


def _find_uncovered_anchors(duplicates: DataFrame) -> DataFrame:
    """Return the anchors whose zones extend beyond the duplicate spans."""
    passage_window = Window.partitionBy(*TEXT_KEY, "passage")
    covered_before = F.col("start_byte") - F.min("start_byte").over(passage_window)
    covered_after = F.max("end_byte").over(passage_window) - F.col("end_byte")
    is_uncovered = (F.col("margin_before") > covered_before) | (
        F.col("margin_after") > covered_after
    )
    flagged_df = _with_passage_id(duplicates).withColumn("is_outer", is_uncovered)
    return flagged_df.where("is_outer").select(*duplicates.columns)


def _select_candidate_zones(
    scratch: Scratch, anchors: DataFrame, uncovered: DataFrame
) -> DataFrame:
    """Merge the uncovered anchors' zones with the first occurrence of each zone sharing such an anchor."""
    matching_anchors = anchors.join(
        scratch.store(uncovered.select(*_NGRAM_KEY).distinct()), _NGRAM_KEY, "semi"
    )
    zone = F.struct(
        *TEXT_KEY,
        F.expr("start_byte - margin_before").alias("start_byte"),
        F.expr("end_byte + margin_after").alias("end_byte"),
        "first_id",
    )
    first_zones = matching_anchors.groupBy("hash", "zone_hash").agg(
        F.min(zone).alias("zone")
    )
    return _merge_spans(
        first_zones.select("zone").union(uncovered.select(zone)).select("zone.*")
    )


def _extract_zone_windows(
    zones: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return the span and hashes of every window of ``window_size`` words within the zones."""
    start = F.col("start_byte")
    end = F.col("end_byte")
    zone_texts = with_span_text(zones, texts).select(
        *TEXT_KEY, start.alias("origin"), "text"
    )
    windows = flat_map_text(
        zone_texts, lambda batch: _extract_windows(batch, window_size), _NGRAM_SCHEMA
    )
    absolute_offsets = {
        "start_byte": start + F.col("origin"),
        "end_byte": end + F.col("origin"),
    }
    return windows.withColumns(absolute_offsets).drop("origin")


def _with_passage_id(spans: DataFrame) -> DataFrame:
    """Assign the same ``passage`` ID to spans that overlap or are one space or line break apart."""
    span_window = Window.partitionBy(*TEXT_KEY).orderBy(
        "start_byte", "end_byte", "first_id"
    )
    prev_max_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn("is_apart", F.col("start_byte") > prev_max_end + 1)
    return flagged_df.withColumn("passage", F.count_if("is_apart").over(span_window))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one span per passage."""
    merged_df = (
        _with_passage_id(spans)
        .groupBy(*TEXT_KEY, "passage")
        .agg(
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
            F.min("first_id").alias("first_id"),
        )
    )
    return merged_df.drop("passage")
