"""Tests that the vectorized code run on executors matches plain Python on arbitrary text."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinegrove.llm.tasks import SLICE_BYTES, iter_batch_slices
from cinegrove.llm.tokenizing import encode, read_tokenizer
from cinegrove.llm.words import WHITESPACE, TokenizedTexts
from tests.llm.corpus import build_shingle_set, token_ids

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　",
    *"aAbé漢1.,'<|🙂\0",
    "  ",
    "\n\n",
    "'s",
    "the",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25
).map("".join)
TEXT_LIST_STRATEGY = st.lists(
    st.none() | TEXT_STRATEGY | st.text(max_size=12), min_size=1, max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_batched_words_and_shingles_match_per_text_reference(texts):
    tokenized = TokenizedTexts(
        pa.array(["cut off", *texts], pa.string())[1:], WHITESPACE
    )
    decoded_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    words_per_text = [
        decoded_words[start:end] for start, end in pairwise(tokenized.bounds)
    ]
    assert words_per_text == [(text or "").encode().lower().split() for text in texts]

    hashed_sets = tokenized.shingle_sets(3)
    reference_sets = [build_shingle_set(text, 3) for text in texts]
    for i in range(len(texts)):
        overlaps = [len(np.intersect1d(hashed_sets[i], other)) for other in hashed_sets]
        assert overlaps == [len(reference_sets[i] & other) for other in reference_sets]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    definition = read_tokenizer(path)

    @given(TEXT_LIST_STRATEGY)
    @settings(deadline=None, max_examples=600)
    def assert_ids_match(texts):
        ids, offsets = encode(definition, pa.array(texts, pa.string()), 0)
        ids_per_text = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert ids_per_text == [token_ids(text, path) for text in texts]

    assert_ids_match()


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("cinegrove.llm.tokenizing.CACHE_BYTES", 2000)
    for start in range(0, 300, 50):
        text = " ".join(f"w{number}x" for number in range(start, start + 450))
        assert encode(read_tokenizer(), pa.array([text]), 0)[0].tolist() == token_ids(
            text
        )


def test_batch_slices_cover_all_rows_with_bounded_size():
    texts = pa.array([None] * 9000 + ["x" * 100_000] * 40)
    slices = list(iter_batch_slices(texts))
    assert [
        row
        for batch_slice in slices
        for row in range(batch_slice.start, batch_slice.stop)
    ] == list(range(9040))
    assert max(texts[batch_slice].nbytes for batch_slice in slices) < 1.2 * SLICE_BYTES
