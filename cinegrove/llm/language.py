"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, with one bit per
language in every slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain
it. A text's hits are counted per language and corrected for the expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import (
    flatten_to_bytes,
    map_text,
    ship_package,
    iter_batch_slices,
)
from cinegrove.llm.words import mix64

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
NUM_PROBES = 2
MAX_LANGUAGES = 256
MAX_SLOT_BITS = 24

_CHUNK_BYTES = 1 << 16
_NON_ALPHA_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Language ``i`` uses bit ``i % 8`` of ``planes[i // 8]`` slots."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams per language, net of false positives."""
        mask_counts = np.zeros((len(self.planes), len(texts), 256))
        for text_indices, hashes in _iter_ngram_hashes(texts):
            first = text_indices[0]
            num_texts = text_indices[-1] - text_indices[0] + 1
            slots = _probe_slots(hashes, self.planes.shape[1])
            for plane, plane_counts in zip(self.planes, mask_counts):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                histogram = np.bincount(
                    (text_indices - first) * 256 + masks, minlength=num_texts * 256
                )
                plane_counts[first : first + num_texts] += histogram.reshape(
                    num_texts, 256
                )
        hits = np.hstack(mask_counts @ _MASK_TO_BITS)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's highest-scoring language and that language's coverage."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages:
            coverage = self.coverage(texts.filter(has_letter))
            row_mask = has_letter.to_numpy(zero_copy_only=False)
            labels[row_mask] = np.array(self.languages, object)[coverage.argmax(axis=1)]
            scores[row_mask] = coverage.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def fit_language_filters(
    docs: DataFrame,
    documents_per_language: int = 3000,
    slot_bits: int = 21,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Fit Bloom filters on the rows where both ``text`` and ``lang`` are non-null.

    Args:
        documents_per_language: Approximate sample size per language. The sampling hash includes
            ``doc_id``, so a large group of duplicates is not sampled as a whole.
        slot_bits: The filters have ``2 ** slot_bits`` slots, each with one bit per language.
        min_relative_rate: Minimum frequency of an n-gram in a language, relative to the language
            that uses it most, for it to be added. This excludes quotations from other languages.
    """
    if slot_bits > MAX_SLOT_BITS:
        raise ValueError(
            f"filters are broadcast, so slot_bits may not exceed {MAX_SLOT_BITS}"
        )
    labelled = docs.select("doc_id", "lang", "text").where("lang is not null")
    doc_counts = dict(labelled.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))
    planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        lang_index = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        doc_count = F.lit([doc_counts[lang] for lang in languages])[lang_index]
        hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), doc_count)
        sample = labelled.where(hash_bucket < documents_per_language)
        with Scratch(docs.sparkSession) as scratch:
            counts = scratch.store(
                _count_ngrams(sample.select(lang_index.alias("language"), "text"))
            )
            slots = _build_slot_masks(
                _filter_characteristic_ngrams(counts, min_relative_rate), 1 << slot_bits
            ).toArrow()
        planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
            "mask"
        ].to_numpy()
    fill_ratios = [np.mean(planes[i // 8] >> i % 8 & 1) for i in range(len(languages))]
    return LanguageFilters(languages, planes, np.array(fill_ratios) ** NUM_PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, replacing existing columns of those names.

    Predictions use only ``text``, without truncation, and rows and their order are preserved. A
    text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    filters contain no languages. Ties go to the first language in alphabetical order.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Drop rows whose text has no letters or scores below ``min_score`` in every language.

    If the filters contain no languages, texts cannot be classified and all rows are kept.
    """
    if not filters.languages:
        return docs
    prediction = _predict_language(docs, filters)
    return docs.where((prediction["score"] > 0) & (prediction["score"] >= min_score))


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return_type = "STRUCT<lang STRING, score DOUBLE>"
    return map_text(
        docs, lambda texts: broadcast_filters.value.predict(texts), return_type
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (text indices, n-gram hashes) over lowercased, space-delimited words."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_ALPHA_TO_SPACE), np.uint8)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = np.append(False, (data[1:] == ord(" ")) & (data[:-1] == ord(" ")))
    is_extra_space[offsets[:-1]] = False
    extra_spaces = np.flatnonzero(is_extra_space)
    data = np.pad(np.delete(data, extra_spaces), (0, 8))
    offsets = offsets - extra_spaces.searchsorted(offsets)

    for start in range(0, offsets[-1], _CHUNK_BYTES):
        end = min(start + _CHUNK_BYTES, offsets[-1])
        sizes = np.diff(offsets.clip(start, end))
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        bytes_left = np.repeat(offsets[1:], sizes) - np.arange(start, end)
        byte_windows = np.ndarray(end - start, "<u8", data, start, (1,)).copy()
        for size in NGRAM_BYTES:
            in_bounds = bytes_left >= size
            if in_bounds.any():
                yield text_indices[in_bounds], mix64(
                    byte_windows[in_bounds] & ((1 << 8 * size) - 1)
                ).view(np.int64)


def _probe_slots(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    return [
        (hashes >> 64 // NUM_PROBES * probe) & (slot_count - 1)
        for probe in range(NUM_PROBES)
    ]


def _count_ngrams(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for batch_slice in iter_batch_slices(texts):
                    chunks = [
                        np.empty(0, np.int64),
                        *(
                            hashes
                            for _, hashes in _iter_ngram_hashes(texts[batch_slice])
                        ),
                    ]
                    ngrams, counts = np.unique(
                        np.concatenate(chunks), return_counts=True
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"language": languages, "gram": ngrams, "uses": counts}
                    )

    ship_package(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        count_partition, "language INT, gram BIGINT, uses BIGINT"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _filter_characteristic_ngrams(
    counts: DataFrame, min_relative_rate: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rate = F.col("uses") / F.col("total")
    relative_rate = rate / F.max(rate).over(Window.partitionBy("gram"))
    with_rates = counts.join(F.broadcast(totals), "language").withColumn(
        "relative", relative_rate
    )
    return with_rates.where(F.col("relative") >= min_relative_rate)


def _build_slot_masks(ngrams: DataFrame, slot_count: int) -> DataFrame:
    shifted = (
        F.shiftright("gram", 64 // NUM_PROBES * probe) for probe in range(NUM_PROBES)
    )
    slot = F.explode(F.array(*(bits.bitwiseAND(slot_count - 1) for bits in shifted)))
    probes = ngrams.select("language", slot.alias("slot"))
    by_slot = probes.groupBy(F.expr("language div 8").alias("plane"), "slot")
    return by_slot.agg(F.bit_or(F.expr("shiftleft(1, language % 8)")).alias("mask"))
