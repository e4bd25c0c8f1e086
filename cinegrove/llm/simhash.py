"""SimHash fingerprints of word windows, and an index for exact Hamming radius search."""

import numpy as np

from cinegrove.llm.tasks import sizes_to_offsets
from cinegrove.llm.words import mix64

NUM_BLOCKS = 4

_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)


class WindowHasher:
    """Computes SimHash fingerprints of word windows in constant time per window, for any width.

    Each of the 64 bits is set by majority vote over the window's bigram hashes (Charikar, 2002).
    Bit counts are stored as prefix sums, with several counters packed into each machine word.
    """

    def __init__(self, word_hashes: np.ndarray, max_width: int) -> None:
        self._counter = np.min_scalar_type(max_width)
        bigram_hashes = mix64(word_hashes[:-1] * np.uint64(3) + word_hashes[1:])
        hash_bits = np.zeros((len(bigram_hashes) + 1, 64), self._counter)
        hash_bits[1:] = np.unpackbits(bigram_hashes.view(np.uint8)).reshape(-1, 64)
        self._sums = np.cumsum(hash_bits.view(np.uint64), axis=0)

    def fingerprints(self, word_starts: np.ndarray, width: int) -> np.ndarray:
        """Return the fingerprints of the windows of ``width`` bigrams starting at ``word_starts``."""
        bit_counts = self._sums.take(word_starts + width, axis=0)
        bit_counts -= self._sums.take(word_starts, axis=0)
        return np.packbits(bit_counts.view(self._counter) > width // 2).view(np.uint64)


def block_error_masks(radius: int) -> np.ndarray:
    """Return all possible XOR masks for the closest block of two fingerprints within ``radius``."""
    return _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // NUM_BLOCKS]


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one block.
    Each is indexed under all such variants of each block, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        error_masks = block_error_masks(radius)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ error_masks).ravel()
            offsets = sizes_to_offsets(
                np.bincount(variants, minlength=len(_BLOCK_VALUES))
            )
            entries = variants.argsort(kind="stable") // len(error_masks)
            self._tables.append((offsets.astype(np.int32), entries.astype(np.int32)))

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and match indices of all pairs within the radius, possibly with duplicates."""
        matches = []
        for block, (offsets, entries) in zip(
            _split_into_blocks(fingerprints).astype(np.intp), self._tables
        ):
            starts = offsets.take(block)
            ends = offsets[1:].take(block)
            query_idx = np.flatnonzero(ends > starts)
            bucket_sizes = ends[query_idx] - starts[query_idx]
            bases = np.repeat(ends[query_idx] - np.cumsum(bucket_sizes), bucket_sizes)
            query_idx = np.repeat(query_idx, bucket_sizes)
            candidate_idx = entries.take(bases + np.arange(len(bases)))
            diff_bits = fingerprints.take(query_idx) ^ self._fingerprints.take(
                candidate_idx
            )
            within_radius = np.bitwise_count(diff_bits) <= self._radius
            matches.append((query_idx[within_radius], candidate_idx[within_radius]))
        return tuple(map(np.concatenate, zip(*matches)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T.copy()
