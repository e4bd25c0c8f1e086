"""Synthetic test documents and plain Python reference implementations of the operators."""

import random
import string
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinegrove.llm.tokenizing import read_tokenizer
from cinegrove.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !",
    "a\0b c d",
    "ÉTÉ İß 漢字 🙂",
    "<|endoftext|>",
]

# Column names that the operators use themselves, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score lang_pred predicted kept keep_id group_size group rest digit doc chars node digest keys"
    " version component_id count start length piece ids offset sequence_id _share shard position"
    " scan row_id labels matches leaks similarity item_id start_byte spans row data removed_chars"
    " toxic task language place key entries"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple], tasks: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows and add ``CONFLICTING_COLUMNS``."""
    records = (dict(zip(("doc_id", "text", "lang"), row)) for row in rows)
    df = create_local_df(spark, records, "doc_id BIGINT, text STRING, lang STRING")
    return with_conflicting_columns(df.repartition(tasks))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def generate_words(
    seed: int, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for edit_no in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{seed}x{edit_no}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word], [new_word, words[index]], []]
        )
    return words


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_all_pairs(shingle_sets: dict, min_jaccard_percent: int) -> dict:
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= min_jaccard_percent * len(left_set | right_set)
    ]
    return find_connected_components(shingle_sets, edges)


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(path))


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 0]


def as_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
