"""Tests that token files round-trip losslessly using the minimum bit width for the vocabulary."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from cinegrove.llm import queries
from cinegrove.llm.tables import read_corpus_table
from cinegrove.llm.token_files import read_token_index, read_tokens, write_token_files
from cinegrove.llm.token_shards import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    pack_ids,
    unpack_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    generate_words,
    token_ids,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_bit_packed_in_little_endian_order(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 48, np.uint32)
    expected_int = sum(
        value << bits * position for position, value in enumerate(ids.tolist())
    )
    packed = pack_ids(ids, bits).tobytes()
    assert packed == expected_int.to_bytes(6 * bits, "little")
    assert unpack_ids(packed, bits).tolist() == ids.tolist()


def test_shard_supports_random_access_reads(tmp_path):
    ids = np.arange(5000, dtype=np.uint32) * 26
    path = str(tmp_path / "one.bin")
    with ShardWriter(path, 17) as writer:
        for chunk in np.split(ids, [0, 3, 1500, 1501]):
            writer.append(chunk)
        with pytest.raises(ValueError, match="17 bits"):
            writer.append(np.array([1 << 17], np.uint32))
    with ShardReader(path) as reader:
        for position, count in [
            (0, 5000),
            (1023, 2),
            (1024, 1024),
            (4999, 1),
            (2048, 0),
        ]:
            assert (
                reader.read(position, count).tolist() == ids[position:][:count].tolist()
            )
        with pytest.raises(IndexError):
            reader.read(5000, IDS_PER_BLOCK)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "my tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 450_000)),
        *(" ".join(generate_words(n, n)) for n in range(50)),
    ]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    write_token_files(documents(session, rows[::-1]), output_dir)
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "my tokens/ids/00000000-abandoned.bin").write_bytes(b"half a file")

    token_lists = [token_ids(text) for _, text in rows]
    starts = accumulate(map(len, token_lists), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, token_lists)
    ]
    index_df = read_token_index(session, output_dir)
    assert index_df.select("shard").distinct().count() > 3
    for selected_df, expected_rows in [
        (index_df, expected),
        (index_df.where("doc_id % 3 = 1"), expected[5::3]),
    ]:
        stored_rows = read_tokens(selected_df, output_dir).orderBy("start").collect()
        assert [(*row[:3], as_ids(row.ids)) for row in stored_rows] == expected_rows
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(session, rows[:1]), output_dir)


def test_null_id_rows_are_distributed_across_shards_sorted_by_text(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        " ".join(generate_words(n % 20, 15, "abé漢") + generate_words(n, 3))
        for n in range(200)
    ]
    write_token_files(documents(session, [(None, text) for text in texts]), output_dir)
    index_df = read_token_index(session, output_dir)
    assert index_df.select("shard").distinct().count() > 3
    stored_rows = read_tokens(index_df, output_dir).orderBy("start").collect()
    assert [as_ids(row.ids) for row in stored_rows] == list(
        map(token_ids, sorted(texts))
    )


def test_small_vocabulary_uses_minimum_bit_width(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate("?abcd")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(tokenizer_path := str(tmp_path / "tiny.json"))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, [(1, "d a b " * 341)]), output_dir, tokenizer_path
    )
    [shard] = (tmp_path / "tokens/ids").iterdir()
    assert shard.stat().st_size == 16 + 1024 * 3 // 8
    stored_row = read_tokens(read_token_index(spark, output_dir), output_dir).first()
    assert as_ids(stored_row.ids) == [4, 1, 2] * 341 + [0]


def test_job_output_matches_reference_tokenizer(spark, data_dir):
    docs = sorted(read_corpus_table(spark, data_dir, "documents").collect())
    token_arrays = [np.array(token_ids(doc.text), "<u4") for doc in docs]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc.doc_id, start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, token_arrays)
    ]
    assert sorted(queries.token_files(spark, data_dir).collect()) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), output_dir := str(tmp_path / "tokens"))
    assert read_tokens(read_token_index(spark, output_dir), output_dir).collect() == []
