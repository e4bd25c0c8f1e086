"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Documents are grouped by their first chunk of bytes. Groups with multiple documents are split again
by the next chunk, until each has a single document or its texts are exhausted. Texts are compared
byte for byte, so hash collisions cannot cause false matches. The chunk size grows at each level, so
even long duplicates need few levels, and each level processes only the unresolved documents.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.llm.scratch import Scratch
from cinegrove.llm.words import WHITESPACE

INITIAL_CHUNK_BYTES = 96
CHUNK_GROWTH_FACTOR = 16
MAX_CHUNK_BYTES = 1 << 20


def remove_whitespace(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks (U+0009 to U+000D). Null becomes an empty string."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE.decode(),
        non_null_text,
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    carry: Sequence[str] = (),
    initial_chunk_bytes: int = INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Group documents with identical ``content``, by default their text with whitespace removed.

    Each group keeps the row with the most code points in ``text``, breaking ties by smallest
    ``doc_id``, nulls last. Null text is treated as empty. Every input row appears in the output and
    counts toward its group size, so identical rows are either all kept or all dropped. Empty input
    produces empty output.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the passthrough columns listed in
        ``carry``. Other columns are ignored.
    """
    content = (
        remove_whitespace("text") if content is None else F.coalesce(content, F.lit(""))
    )
    char_count = F.coalesce(F.length("text"), F.lit(0)).alias("chars")
    unresolved = docs.select(
        F.struct("doc_id", *carry).alias("doc"),
        char_count,
        F.lit(0).cast("long").alias("group"),
        content.cast("binary").alias("rest"),
    )
    with Scratch(docs.sparkSession) as scratch:
        resolved_dfs, chunk_bytes = [], initial_chunk_bytes
        while not resolved_dfs or not unresolved.isEmpty():
            regrouped = _split_groups(scratch, unresolved, chunk_bytes)
            resolved_dfs.append(
                regrouped.where("is_settled").withColumn(
                    "level", F.lit(len(resolved_dfs))
                )
            )
            unresolved, chunk_bytes = regrouped.where("not is_settled"), min(
                chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES
            )
        assignments = _select_canonical_documents(
            scratch, reduce(DataFrame.union, resolved_dfs)
        )
        is_kept = F.col("doc.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        passthrough_columns = [F.col("doc")[name].alias(name) for name in carry]
        return scratch.result(
            assignments.select(
                "doc.doc_id", "keep_id", "group_size", is_kept, *passthrough_columns
            )
        )


def _split_groups(
    scratch: Scratch, unresolved: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Split groups by their next ``chunk_bytes`` bytes. Unique documents get a null group."""
    chunked = unresolved.withColumn("digit", F.substring("rest", 1, chunk_bytes))
    # The count uses map-side aggregation, and the join spreads a skewed group across tasks.
    duplicate_keys = (
        chunked.groupBy("group", "digit").count().where("count > 1").drop("count")
    )
    subgroups = scratch.store(
        duplicate_keys.withColumn("subgroup", F.monotonically_increasing_id())
    )
    remainders = chunked.withColumn("rest", F.substr("rest", F.lit(chunk_bytes + 1)))
    is_resolved = F.col("subgroup").isNull() | (F.length("digit") < chunk_bytes)
    # Avoid a broadcast join: compressed file size is a poor estimate of long chunks' memory use.
    return scratch.store(
        remainders.join(subgroups.hint("merge"), ["group", "digit"], "left").select(
            "doc",
            "chars",
            F.col("subgroup").alias("group"),
            F.when(~is_resolved, F.col("rest")).alias("rest"),
            is_resolved.alias("is_settled"),
        )
    )


def _select_canonical_documents(scratch: Scratch, resolved: DataFrame) -> DataFrame:
    unique_docs = resolved.where("group is null")
    duplicates = resolved.where("group is not null")
    doc_id = F.col("doc.doc_id")
    canonical_id = F.min(F.struct(-F.col("chars"), doc_id.isNull(), doc_id))["doc_id"]
    canonical_docs = duplicates.groupBy("level", "group").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = duplicates.join(scratch.store(canonical_docs), ["level", "group"])
    return joined.select("doc", "keep_id", "group_size").union(
        unique_docs.select("doc", doc_id, F.lit(1))
    )
