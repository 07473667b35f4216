"""Store a corpus as compressed token ids, and read it back in full or by document id.

A token folder contains seekable Zstandard files in doc_id order and a Parquet manifest that lists
them. Each task attempt writes its own file, and the manifest records only the attempts that Spark
commits, so a lost executor can leave an orphaned file but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, row_number

from tillhouse.llm.documents import (
    select_id_and_text,
    coalesce_doc_id,
    restore_null_ids,
)
from tillhouse.llm.histogram_sort import (
    RANGE_BYTES,
    range_partition_by_id,
    with_id_ranges,
)
from tillhouse.llm.seekable import FRAME_TOKENS, TokenFileReader, TokenFileWriter
from tillhouse.llm.storage import resolve_filesystem
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    chunks,
    map_partitions,
    rows_in,
)
from tillhouse.llm.tokens import ENCODING_CHUNK_BYTES, TOKEN_ID_DTYPE, Encoder
from tillhouse.sources import files

_MANIFEST_SCHEMA = "file_name string, last_doc_id long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = FRAME_TOKENS,
    file_text_bytes: int = RANGE_BYTES,
) -> None:
    """Encode every text, append `end_id`, and write the ids in doc_id order to a new token folder.

    A file covers about `file_text_bytes` of text. Smaller frames make single documents cheaper to
    read, and compress less well.

    A null or empty text is stored as the end id alone, and a long one spans many frames. Rows that
    share an id are all stored, ordered by a hash of the text, and null ids come last. An empty table
    gives a manifest without files. Other columns aren't stored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path))
    folder_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = (
            f"tokens-{first_batch['range_no'][0].as_py():05d}-{uuid.uuid4().hex}.zst"
        )
        file_system, path = resolve_filesystem(folder_uri)
        file_system.create_dir(path)
        max_token_id = max(encoder.value.tokenizer.get_vocab_size() - 1, end_id)
        n_documents = n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as output:
            writer = TokenFileWriter(output, max_token_id, frame_tokens)
            for chunk in chunks(chain([first_batch], batches), ENCODING_CHUNK_BYTES):
                token_ids, offsets = encoder.value.encode(chunk["text"], end_id)
                doc_ids = chunk["doc_id"].to_numpy()
                writer.append(doc_ids, np.diff(offsets), token_ids)
                n_documents += len(doc_ids)
                n_tokens += len(token_ids)
            writer.finish()
        yield [file_name], doc_ids[-1:], [n_documents], [n_tokens]

    partitioned_df = range_partition_by_id(select_id_and_text(docs), file_text_bytes)
    map_partitions(partitioned_df, write_partition, _MANIFEST_SCHEMA).repartition(
        1
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose doc_id is in `doc_ids_df`. Unknown ids are ignored.

    Columns: doc_id, start (the document's token offset in the corpus), n_tokens, and token_ids as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job if it has to be read.
    """
    folder_uri = files.qualify_path(spark, folder)
    file_window = Window.orderBy("last_doc_id", "file_name")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # Safe to collect: the manifest has one row per histogram sort range, and the range count is bounded.
    last_doc_ids = sorted(
        row.last_doc_id for row in manifest.select("last_doc_id").collect()
    )
    files_df = manifest.select(
        (row_number().over(file_window) - 1).alias("file_no"),
        "file_name",
        (F.sum("n_tokens").over(file_window) - col("n_tokens")).alias("start"),
    )
    if doc_ids_df is not None:
        requests = with_id_ranges(
            doc_ids_df.select(coalesce_doc_id(doc_ids_df).alias("doc_id")).distinct(),
            last_doc_ids,
        ).selectExpr(
            "doc_id",
            "explode(sequence(first_range, first_range + n_ranges - 1)) AS file_no",
        )
        files_df = files_df.join(
            requests.groupBy("file_no").agg(collect_set("doc_id")), "file_no"
        )

    def read_file(
        file_name: str, token_offset: int, doc_ids: list[int] | None = None
    ) -> Iterator[tuple]:
        file_system, path = resolve_filesystem(f"{folder_uri}/{file_name}")
        with file_system.open_input_file(path) as source:
            reader = TokenFileReader(source)
            indices = np.arange(len(reader.doc_ids))
            for index in (
                indices
                if doc_ids is None
                else indices[np.isin(reader.doc_ids, doc_ids)]
            ):
                token_ids = reader.read(index).astype(TOKEN_ID_DTYPE)
                yield reader.doc_ids[index], token_offset + reader.starts[index], len(
                    token_ids
                ), token_ids.tobytes()

    def read_files(batches: Batches) -> Iterator[Columns]:
        for _, *request in chain.from_iterable(map(rows_in, batches)):
            yield from rows_to_columns(read_file(*request))

    partitioned_by_file = files_df.repartitionById(max(len(last_doc_ids), 1), "file_no")
    return restore_null_ids(
        map_partitions(partitioned_by_file, read_files, _DOCUMENTS_SCHEMA)
    )
