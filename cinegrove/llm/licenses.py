"""License scanning as an exact set-similarity join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains a given fraction of the
template's tokens. Tokens are ordered by ascending corpus frequency, and three filters
(Xiao et al., 2008) prune candidate pairs without losing a match:

- length: the block has enough template tokens in total;
- prefix: the block has at least one token from the template's prefix (its rarest tokens);
- position: from the first shared token on, both have enough tokens left.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.llm.license_templates import PHRASES, TEMPLATES
from cinegrove.llm.scratch import Scratch
from cinegrove.llm.tasks import sizes_to_offsets, map_text, to_list_array
from cinegrove.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, sorted_unique
from cinegrove.session import create_local_df

LabelledTexts = Sequence[tuple[str, str]]

MAX_TEMPLATE_TOKENS = 1_000_000

_SCAN_SCHEMA = (
    "STRUCT<n_words BIGINT, places ARRAY<STRUCT<word BIGINT, label STRING>>,"
    " blocks ARRAY<STRUCT<word BIGINT, tokens ARRAY<INT>>>>"
)
_MATCHES_SCHEMA = "ARRAY<STRUCT<word BIGINT, label STRING, containment DOUBLE>>"


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Label each document with the licenses mentioned anywhere in its text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks
    overlap by half and are at least four times as long as the longest template, so a notice fits
    entirely in one block even if it has doubled in length. Line breaks have no special meaning.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null text is treated as empty. Other columns are ignored, and empty input gives empty output.

    Args:
        templates: (label, text) pairs. A block matches if it contains at least a ``threshold``
            fraction of the text's tokens.
        phrases: (label, text) pairs whose words must appear consecutively. These produce the
            *base* labels.

    Returns:
        ``doc_id``, ``n_words``; ``n_base``, the number of phrase matches; ``first_word`` and
        ``last_word``, the start positions of the first and last phrase match (null if none);
        ``base_labels`` and all ``labels``, sorted and comma-separated; ``score``, which is 1 for a
        phrase match, otherwise the highest containment of a template match, otherwise 0; and
        ``matches``, with the start position of each matching block.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not _split_labelled_texts(phrases).counts.all():
        raise ValueError("every phrase needs a word")
    template_words = _split_labelled_texts(templates)
    if (
        not templates
        or template_words.counts.min() < 2
        or len(template_words.codes) > MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"templates need two words each, and {MAX_TEMPLATE_TOKENS} at most in all"
        )
    token_sets = template_words.shingle_sets(2)
    vocabulary = sorted_unique(np.concatenate(token_sets))
    stride = 2 * int(template_words.counts.max())
    template_records = [
        {
            "template": template_id,
            "label": label,
            "own_tokens": vocabulary.searchsorted(tokens).tolist(),
            "needed": math.ceil(Fraction(str(threshold)) * len(tokens)),
        }
        for template_id, ((label, _), tokens) in enumerate(zip(templates, token_sets))
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC)
        columns = [
            words.counts,
            _find_phrase_positions(words, phrases),
            _extract_blocks(words, vocabulary, stride),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "places", "blocks"])

    with Scratch(docs.sparkSession) as scratch:
        scan_results = docs.select(
            "doc_id", map_text(docs, scan_batch, _SCAN_SCHEMA).alias("scan")
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        scanned = scratch.store(scan_results.select(row_id, "doc_id", "scan.*"))
        matches = _match_blocks(
            scanned.select("row_id", F.inline("blocks")), template_records
        )
        return scratch.result(_summarize_matches(scanned, matches))


def _split_labelled_texts(labelled_texts: LabelledTexts) -> TokenizedTexts:
    return TokenizedTexts(
        pa.array([text for _, text in labelled_texts], pa.string()),
        ASCII_NON_ALPHANUMERIC,
    )


def _find_phrase_positions(words: TokenizedTexts, phrases: LabelledTexts) -> pa.Array:
    """Return the start position and label of every phrase match in each text."""
    phrase_words = _split_labelled_texts(phrases)
    codes = (
        pc.index_in(phrase_words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrase_words.codes]
    )
    starts, labels = [np.empty(0, np.int64)], []
    for (label, _), phrase in zip(phrases, np.split(codes, phrase_words.bounds[1:-1])):
        positions = np.flatnonzero(words.codes == phrase[0])
        positions = positions[
            positions + len(phrase) <= words.bounds[words.owners[positions] + 1]
        ]
        for offset, code in enumerate(phrase):
            positions = positions[words.codes[positions + offset] == code]
        starts.append(positions)
        labels += [label] * len(positions)
    positions = np.concatenate(starts)
    columns = [
        positions - words.bounds[words.owners[positions]],
        pa.array(labels, pa.string()),
    ]
    order = positions.argsort(kind="stable")
    sorted_matches = pa.StructArray.from_arrays(columns, ["word", "label"]).take(order)
    return to_list_array(sorted_matches, positions[order].searchsorted(words.bounds))


def _extract_blocks(
    words: TokenizedTexts, vocabulary: np.ndarray, stride: int
) -> pa.Array:
    """Return each text's blocks that contain template tokens, with the set of those tokens."""
    positions = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    vocab_indices = pc.index_in(
        pa.array(words.run_hashes(positions, 2).view(np.int64)), pa.array(vocabulary)
    )
    positions = positions[vocab_indices.is_valid().to_numpy(zero_copy_only=False)]
    tokens = vocab_indices.drop_null()
    text_starts = words.bounds[words.owners[positions]]
    later_starts = positions - (positions - text_starts) % stride
    block_starts = np.array(
        [later_starts, np.maximum(later_starts - stride, text_starts)]
    )
    block_token_keys = sorted_unique(
        (block_starts * len(vocabulary) + tokens.to_numpy()).ravel()
    )
    starts, sizes = np.unique(block_token_keys // len(vocabulary), return_counts=True)
    token_lists = to_list_array(
        block_token_keys % len(vocabulary), sizes_to_offsets(sizes)
    )
    columns = [starts - words.bounds[words.owners[starts]], token_lists]
    blocks = pa.StructArray.from_arrays(columns, ["word", "tokens"])
    return to_list_array(blocks, starts.searchsorted(words.bounds))


def _match_blocks(blocks: DataFrame, templates: list[dict]) -> DataFrame:
    """Join blocks to the templates they contain. Broadcast size depends only on the templates."""
    spark = blocks.sparkSession
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens = {token for template in templates for token in template["own_tokens"]}
    rarest_first = sorted(tokens, key=lambda token: (token_counts.get(token, 0), token))
    rank_by_token = {token: rank for rank, token in enumerate(rarest_first)}

    ranked_templates, prefixes = [], []
    for template in templates:
        ranks, min_overlap = (
            sorted(map(rank_by_token.get, template["own_tokens"])),
            template["needed"],
        )
        ranked_templates.append({**template, "own_ranks": ranks})
        prefixes += [
            {**template, "rank": rank} for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    prefix_index = create_local_df(
        spark, prefixes, "rank INT, template INT, needed INT"
    )
    template_sets = create_local_df(
        spark, ranked_templates, "template INT, label STRING, own_ranks ARRAY<INT>"
    )

    rank_lookup = F.from_json(
        F.lit(str([rank_by_token[token] for token in sorted(tokens)])), "ARRAY<INT>"
    )
    eligible_blocks = blocks.where(
        F.size("tokens") >= min(template["needed"] for template in templates)
    )
    ranks = F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    probes = eligible_blocks.select("row_id", "word", ranks.alias("ranks")).select(
        "*", F.posexplode("ranks").alias("position", "rank")
    )
    candidates = probes.join(F.broadcast(prefix_index), "rank").where(
        F.size("ranks") - F.col("position") >= F.col("needed")
    )
    shared_ranks = F.array_intersect("ranks", "own_ranks")
    # A pair appears once per shared prefix token, so deduplicate by keeping only the first.
    verified = candidates.join(F.broadcast(template_sets), "template").where(
        (F.size(shared_ranks) >= F.col("needed"))
        & (F.array_min(shared_ranks) == F.col("rank"))
    )
    containment = F.size(shared_ranks) / F.size("own_ranks")
    return verified.select("row_id", "word", "label", containment.alias("containment"))


def _summarize_matches(scanned: DataFrame, matches: DataFrame) -> DataFrame:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    sorted_matches = F.sort_array(
        F.collect_list(F.struct("word", "label", "containment"))
    )
    matches_per_row = matches.groupBy("row_id").agg(sorted_matches.alias("matches"))
    joined = scanned.join(matches_per_row, "row_id", "left").withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    )
    has_phrase = (F.size("places") > 0).cast("double")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.greatest(has_phrase, F.array_max("matches.containment")).alias("score"),
        "matches",
    )
