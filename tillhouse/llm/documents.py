"""Helpers for normalizing document tables and filtering them by operator results.

Results are keyed by doc_id and `text_hash` to distinguish rows that share an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    struct,
    xxhash64,
)

from tillhouse.llm.storage import materialize_to_scratch

NULL_ID_SENTINEL = 2**63 - 1


def coalesce_doc_id(df: DataFrame) -> Column:
    """Return doc_id with nulls replaced by `NULL_ID_SENTINEL`."""
    return coalesce(df["doc_id"].cast("long"), lit(NULL_ID_SENTINEL))


def sanitize_text(df: DataFrame) -> Column:
    """Return the text as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(df["text"].cast("string"), lit("")))


def text_hash() -> Column:
    """Return the `text_hash` column for rows from `select_id_and_text`."""
    return xxhash64("text").alias("text_hash")


def text_bytes() -> Column:
    """Cast the text column from `select_id_and_text` to binary, for tasks that operate on bytes."""
    return col("text").cast("binary").alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing nulls in both."""
    return docs.select(
        coalesce_doc_id(docs).alias("doc_id"), sanitize_text(docs).alias("text")
    )


def restore_null_ids(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert `NULL_ID_SENTINEL` back to null in doc_id and `extra_columns`."""
    return df.withColumns(
        {
            name: nullif(name, lit(NULL_ID_SENTINEL))
            for name in ("doc_id", *extra_columns)
        }
    )


def _document_join_condition(docs: DataFrame, doc_keys: DataFrame) -> Column:
    return (coalesce_doc_id(docs) == coalesce_doc_id(doc_keys)) & (
        xxhash64(sanitize_text(docs)) == doc_keys["text_hash"]
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose (doc_id, text_hash) is not in `excluded_keys`.

    The keys are materialized first so Spark knows their size and avoids shuffling text if they can be broadcast.
    """
    excluded_keys = materialize_to_scratch(
        excluded_keys.select("doc_id", "text_hash"), "rejected"
    )
    return docs.join(
        excluded_keys, _document_join_condition(docs, excluded_keys), "left_anti"
    )


def select_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row for each document that `results` marks as `kept`.

    Among rows with the same id and text, keeps the one whose other columns sort first when cast to string.
    """
    dropped_or_duplicate_keys = materialize_to_scratch(
        results.groupBy("doc_id", "text_hash")
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1"),
        "exceptions",
    )
    unique_docs = docs.join(
        dropped_or_duplicate_keys,
        _document_join_condition(docs, dropped_or_duplicate_keys),
        "left_anti",
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    row = struct("*")
    return unique_docs.union(
        docs.join(
            duplicate_keys, _document_join_condition(docs, duplicate_keys), "left_semi"
        )
        .groupBy(coalesce_doc_id(docs), xxhash64(sanitize_text(docs)))
        .agg(min_by(row, row.cast("string")).alias("row"))
        .select("row.*")
    )
