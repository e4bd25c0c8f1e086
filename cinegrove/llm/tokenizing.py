"""Encode text as token IDs using a Hugging Face ``tokenizers`` definition file."""

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cinegrove.llm.tasks import to_binary_array, sizes_to_offsets, flatten_to_bytes
from cinegrove.llm.words import WHITESPACE

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 80 << 20

_CACHE_ENTRY_BYTES = 130
_PARTS_PER_CALL = 200
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


def max_token_id(definition: str) -> int:
    """Return the largest token ID in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def encode(
    definition: str, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token IDs and per-text offsets, appending ``eos_id`` to each text."""
    ids, offsets = _get_worker_encoder(definition).encode(*flatten_to_bytes(texts))
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class _Encoder:
    """Encoder that passes full texts to the tokenizer without caching."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_array(data, offsets).view(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_offsets(
            list(map(len, ids))
        )


class _WordCachingEncoder(_Encoder):
    """Encoder that caches token IDs per word, producing identical output several times faster.

    A byte-level tokenizer always starts a new token at the last whitespace before a word, and at
    punctuation after a letter. Texts can therefore be split there and each segment's IDs cached.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        added_tokens = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            i: token for token, i in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        unsafe_lead_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens.values()),
        }
        self._opens_word = _byte_lookup_table(
            {*range(ord("!"), 256)} - unsafe_lead_bytes
        )
        self._is_mark = _byte_lookup_table(
            {*range(ord("!"), ord("0"))}.difference(*added_tokens.values())
        )
        self._is_letter = _byte_lookup_table({*string.ascii_letters.encode()})
        self._is_space = _byte_lookup_table({*WHITESPACE})
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
            and all(t.content.split() == [t.content] for t in added_tokens)
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        split_points = self._cuts(data, offsets)
        segments = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = flatten_to_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[split_points.searchsorted(offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(data[1:-1] < ord("0")) + 1
        prev_byte = data.take(positions - 1)
        curr_byte = data.take(positions)
        next_byte = data.take(positions + 1)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        is_word_break = (
            self._is_space[curr_byte]
            & self._opens_word[next_byte]
            & ~is_split[positions + 1]
        )
        is_split[positions] |= is_word_break | (
            self._is_letter[prev_byte] & self._is_mark[curr_byte]
        )
        # A space is part of the next word, whereas a newline or tab is a separate segment.
        is_split[positions[is_word_break & (curr_byte != ord(" "))] + 1] = True
        return np.flatnonzero(is_split)

    def _look_up(self, segments: pa.Array) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries first (LIFO).
            while self._known_bytes > CACHE_BYTES * 3 // 4:
                self._known_bytes -= (
                    sum(map(len, self._known.popitem())) + _CACHE_ENTRY_BYTES
                )
        keys = segments.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        data, offsets = flatten_to_bytes(segments.filter(is_miss))
        ids, id_offsets = self._encode_parts(data, offsets)
        encoded = to_binary_array(ids, id_offsets)
        self._known.update(zip(keys[is_miss], encoded.to_numpy(zero_copy_only=False)))
        self._known_bytes += (
            data.nbytes + ids.nbytes + len(encoded) * _CACHE_ENTRY_BYTES
        )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated segments, then recover their offsets from token byte lengths."""
        padded = np.pad(data, (0, 2))
        can_merge = (padded[offsets] == ord(" ")) & self._opens_word[
            padded[offsets + 1]
        ]
        can_merge[:-1] &= np.diff(offsets) > 1
        can_merge[::_PARTS_PER_CALL] = False
        ids, _ = super().encode(data, offsets[~can_merge])
        return ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    """Return the encoder shared by all tasks in a Python worker.

    Tokenizer parallelism is disabled by default so that each task uses only its own core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (_WordCachingEncoder if _WordCachingEncoder.suits(tokenizer) else _Encoder)(
        tokenizer
    )


def _byte_lookup_table(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
