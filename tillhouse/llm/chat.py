"""Format conversation turns as training text with loss masks and attachment lists."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.chat_template import (
    ConversationFormatter,
    Text,
    TokenRates,
    typed_part,
)
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    chunks,
    batch_by_size,
    map_partitions,
    rows_in,
)
from tillhouse.llm.tokens import Encoder

SEGMENT_TURNS = 1024
_FORMATTED_SCHEMA = """conv_id long, segment long, n_turns long, text string,
    loss_spans array<struct<start: long, stop: long>>,
    attachments array<struct<placeholder: string, position: long, type: string, uri: string, n_tokens: long>>,
    n_tokens long"""


def with_segment(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Add the `segment` that `format_conversations` assigns to each turn."""
    return turns.withColumn(
        "segment", expr(f"greatest(bigint(turn), 0) div {segment_turns}")
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    rates: TokenRates = TokenRates(),
    loss_roles: Sequence[str] = ("assistant",),
    parts_column: str | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as ChatML, ordered by `turn`.

    `parts_column` names an array of typed parts that follow the text. A part is a struct with a
    `type` of text, image, audio or document, and any of text, uri, width, height, seconds and pages.

    Returns one row per conversation segment: conv_id, segment, n_turns, text, loss_spans (code point
    offsets of text from `loss_roles`), attachments in order, and n_tokens including expanded
    attachments. A new `segment` starts every `segment_turns` turn numbers, so that a long conversation
    cannot overload a task. Concatenating the segment texts in order gives the full conversation; span
    offsets and placeholder numbers are relative to each segment.

    A null text or role is treated as empty, and null parts are skipped. Null turn numbers sort first.
    Turns with duplicate numbers are all kept, ordered by role and content. Rows with a null conv_id form
    one conversation. Text is never truncated, empty input returns no rows, and other columns are ignored.
    """
    encoder = turns.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def format_segments(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(map(rows_in, chunks(batches)))
        for key, segment_rows in groupby(rows, key=lambda row: row[:2]):
            formatter = ConversationFormatter(rates, loss_roles)
            n_turns = 0
            for *_, role, text, parts in segment_rows:
                formatter.add_turn(
                    role, [Text(text), *map(typed_part, filter(None, parts or ()))]
                )
                n_turns += 1
            yield *key, n_turns, formatter

    def format_partition(batches: Batches) -> Iterator[Columns]:
        for segments in batch_by_size(
            format_segments(batches), lambda segment: segment[-1].length
        ):
            *metadata_columns, formatters = zip(*segments)
            _, offsets = encoder.value.encode(
                pa.array([text for formatter in formatters for text in formatter.plain])
            )
            plain_tokens = np.diff(
                offsets[
                    sizes_to_offsets([len(formatter.plain) for formatter in formatters])
                ]
            )
            yield (
                *metadata_columns,
                [formatter.text for formatter in formatters],
                [formatter.loss_spans for formatter in formatters],
                [formatter.attachments for formatter in formatters],
                plain_tokens + [formatter.other_tokens for formatter in formatters],
            )

    normalized = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        sanitize_text(turns).alias("text"),
        (col(parts_column) if parts_column else lit(None).cast("array<string>")).alias(
            "parts"
        ),
    )
    order = ["conv_id", "segment", "turn", "role", "text", "parts"]
    ordered = (
        with_segment(normalized, segment_turns)
        .select(order)
        .repartition(*order[:2])
        .sortWithinPartitions(order)
    )
    return map_partitions(ordered, format_partition, _FORMATTED_SCHEMA)
