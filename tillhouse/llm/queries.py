"""Run the text operators with their production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text) and, where needed, `labels` (doc_id, toxic) and
`benchmark` (item_id, text). Texts and token ids are reported as digests, which makes the results
small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2, size

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.line_dedup import remove_frequent_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import tokenizer_file
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 1


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_file_contents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files under `target`, read them back, and return a summary row per document."""
    target = target or create_scratch_folder(spark, "tokens")
    write_token_files(
        read(spark, folder),
        target,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        WORD_END_ID,
    )
    documents = read_token_files(spark, target)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return counts and a text digest."""
    deduped = remove_repeated_passages(
        read(spark, folder), window=13, keep_layout=False
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), BYTE_END_ID, length=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_sequences(read(spark, folder), tokenizer_dir).drop("token_ids")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read(spark, folder)).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(read(spark, folder), shingle_words=3, max_distance=3)
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and return counts and a text digest."""
    cleaned = remove_frequent_lines(read(spark, folder), min_documents=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for verbatim or paraphrased benchmark items."""
    return find_contamination(read(spark, folder), read(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    Size-balanced sharding makes no guarantees when the shard count grows, so grown_shard is null.
    """
    sharded = assign_shards(read(spark, folder).select("doc_id", "text"), n_shards)
    return sharded.select(
        "doc_id",
        "size",
        crc32(sanitize_text(sharded)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a fifth of the labels for evaluation."""
    return fit_toxicity(
        read(spark, folder), read(spark, folder, "labels").filter(~_is_holdout())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    return score_toxicity(read(spark, folder), toxicity_model(spark, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )
