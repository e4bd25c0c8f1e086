"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return a subset of ``docs`` with rows unchanged and extra columns preserved. Empty
input produces empty output. The first stage drops null and empty texts; the second drops duplicate
rows and rows with a null ``doc_id``.

Usage: ``python corpus_pipeline.py DATA OUTPUT``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.llm.decontamination import find_leaks
from cinegrove.llm.exact_dedup import find_exact_duplicates
from cinegrove.llm.language import fit_language_filters, filter_known_languages
from cinegrove.llm.near_dedup import find_near_duplicates
from cinegrove.llm.packing import pack_documents
from cinegrove.llm.tables import read_corpus_table
from cinegrove.llm.tokenizing import read_tokenizer
from cinegrove.session import build_session
from cinegrove.sources.files import fingerprint_files
from cinegrove.sources.store import Store, Table
from cinegrove.sources.tables import get_table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages learned from the ``lang`` labels."""
    return filter_known_languages(docs, fit_language_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest (the first on a tie)."""
    retained_ids = (
        find_exact_duplicates(docs.where("doc_id is not null"))
        .where("kept")
        .select("doc_id")
    )
    retained_docs = docs.join(retained_ids.hint("merge"), "doc_id", "semi")
    return retained_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return _exclude_docs(docs, find_near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for a benchmark item."""
    return _exclude_docs(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as a Parquet table named after the stage.

    Rerunning with the same ``output_dir`` reuses completed stages whose inputs are unchanged, so an
    interrupted run resumes where it stopped and a new benchmark reruns only the last two stages.
    """
    store = Store(spark, output_dir)
    fingerprints = _fingerprint_inputs_by_stage(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    cache_key = {}
    for name, stage in STAGES:
        cache_key = {**cache_key, name: fingerprints.get(name)}
        docs = store.build_once(
            Table(name), cache_key, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the output row count of each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="where documents.parquet and benchmark.parquet lie"
    )
    parser.add_argument(
        "output", help="where each stage's rows go; give it again to resume"
    )
    args = parser.parse_args(argv)
    store = Store(build_session(), args.output)
    run(store.spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {store.read(Table(name)).count():,} rows")


def _fingerprint_inputs_by_stage(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return each input's fingerprint, keyed by the first stage that depends on it."""
    return {
        "language_id": fingerprint_files(spark, [get_table_path(sf_dir, "documents")]),
        "decontamination": fingerprint_files(
            spark, [get_table_path(sf_dir, "benchmark")]
        ),
        "packing": xxhash.xxh3_64_hexdigest(read_tokenizer().encode()),
    }


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    # Force a sort-merge join: the ID set grows with the corpus, so it must not be broadcast.
    return docs.join(excluded_docs.select("doc_id").hint("merge"), "doc_id", "anti").to(
        docs.schema
    )


if __name__ == "__main__":
    main()
