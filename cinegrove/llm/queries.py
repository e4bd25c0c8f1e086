"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.llm.decontamination import flag_contaminated
from cinegrove.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from cinegrove.llm.jaccard import SimilarityOptions
from cinegrove.llm.language import fit_language_filters, identify_languages
from cinegrove.llm.licenses import scan_licenses
from cinegrove.llm.near_dedup import find_near_duplicates
from cinegrove.llm.packing import pack_documents
from cinegrove.llm.passages import find_duplicate_passages, remove_passages
from cinegrove.llm.tables import read_corpus_table
from cinegrove.llm.token_files import read_token_index, read_tokens, write_token_files
from cinegrove.llm.toxicity import fit_toxicity, score_toxicity
from cinegrove.session import new_temp_path


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    predictions = identify_languages(
        docs, fit_language_filters(docs.where("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityOptions(3, 0.85)
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token IDs."""
    packed_df = pack_documents(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing passages that already occur in an earlier document."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    cleaned_df = remove_passages(docs, find_duplicate_passages(docs))
    return cleaned_df.withColumn("has_repeats", F.col("removed_chars") > 0)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one to keep per group."""
    digest = F.sha2(remove_whitespace("text"), 256)
    docs = _read_documents(spark, data_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files and list the stored documents with checksums."""
    output_path = output_dir or new_temp_path(spark)
    write_token_files(_read_documents(spark, data_dir), output_path)
    tokens_df = read_tokens(read_token_index(spark, output_path), output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    return scan_licenses(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
