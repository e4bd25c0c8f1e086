"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinegrove.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    enumerate_group_items,
)

WHITESPACE = b"\t\n\v\f\r "
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# Half-open code point ranges of scripts and punctuation that are not delimited by spaces.
_UNSPACED_SCRIPT_RANGES = [
    (0x00A0, 0x00C0),  # Latin-1 punctuation and symbols
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1360, 0x1369),  # Ethiopic punctuation
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1B80),  # Tai scripts, Buginese, Balinese
    (0x2000, 0x2070),  # General punctuation
    (0x2E80, 0xA4D0),  # Han, kana, CJK punctuation, Yi
    (0xA980, 0xAAE0),  # Javanese, Cham, Myanmar extensions, Tai Viet
    (0xF900, 0xFB00),  # Han compatibility forms
    (0xFF00, 0xFFF0),  # Full-width and half-width forms
    (0x20000, 0x40000),  # Rare Han
]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer with full avalanche, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and split on ``separators``. Null texts have no words.

    With ``split_unspaced``, each character of a script written without spaces, such as Chinese or
    Thai, is treated as a separate word, as is each typographic quote, dash or space.

    Attributes:
        data, byte_bounds: The concatenated bytes of all texts, and the byte offsets of each text.
        starts, ends: The start and end offsets of each word in ``data``.
        bounds: Word offsets. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
        vocabulary, codes: The distinct words, and each word's index in the vocabulary.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, split_unspaced: bool = False
    ) -> None:
        self.data, self.byte_bounds = flatten_to_bytes(pc.ascii_lower(texts))
        is_word_byte = bytes(code not in separators for code in range(256))
        word_mask = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.byte_bounds] = False
        if split_unspaced:
            continues_word[_unspaced_char_boundaries(self.data)] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        words = to_binary_array(
            self.data[word_mask], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_strings(self.vocabulary).take(self.codes)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each span of words, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums.take(starts + lengths) - prefix_sums.take(starts))
            * inverse_powers.take(starts)
        )

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ``size``-word shingle hashes of the spans, and their offsets.

        A span shorter than ``size`` produces one shingle, and an empty span produces none.
        """
        counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
        span_indices, positions = enumerate_group_items(counts)
        hashes = self.run_hashes(
            starts[span_indices] + positions, np.minimum(lengths, size)[span_indices]
        )
        return hashes, sizes_to_offsets(counts)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as int64, to match Spark's BIGINT."""
        hashes, offsets = self.shingles(self.bounds[:-1], self.counts, size)
        signed_hashes = hashes.view(np.int64)
        return [
            sorted_unique(signed_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash * base ** position``, and the modular inverses of those powers."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64))
            for base in (_GOLDEN, pow(_GOLDEN, -1, 1 << 64))
        )
        return np.insert(np.cumsum(self.hashes * powers), 0, 0), inverse_powers


def _unspaced_char_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 start and end offsets of characters in ``_UNSPACED_SCRIPT_RANGES``."""
    starts = np.flatnonzero(data >= 0xC0)
    byte1, byte2, byte3 = (
        data.take(starts + n, mode="clip").astype(np.int32) for n in range(3)
    )
    # UTF-8 preserves code point order, and the first three bytes are enough to identify the range.
    range_bounds = [
        chr(code).encode().ljust(3, b"\0")[:3]
        for span in _UNSPACED_SCRIPT_RANGES
        for code in span
    ]
    keys = np.array([int.from_bytes(bound, "big") for bound in range_bounds])
    is_unspaced = keys.searchsorted(byte1 << 16 | byte2 << 8 | byte3, "right") % 2 == 1
    ends = np.minimum(starts + 2 + (byte1 >= 0xE0) + (byte1 >= 0xF0), len(data))
    return np.concatenate([starts[is_unspaced], ends[is_unspaced]])
