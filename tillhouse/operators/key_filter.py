"""Tell the few rows that can match a table of keys from the many that can't, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.names import quoted
from tillhouse.operators.frames import estimated_bytes

_MAX_WORDS = 2**21
_WORDS_PER_BLOCK = 1024
_KEYS_PER_WORD = 4
_STORED_BYTES_PER_KEY = 4


def _bloom_word_and_mask(
    values: Sequence[Column | str], n_words: int
) -> tuple[Column, Column]:
    """The 64-bit word of the filter that a key falls into, and the three bits that it sets there."""
    key_hash = xxhash64(*values)
    places = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), place) for place in places
    )
    return (shiftrightunsigned(key_hash, 18) % n_words).cast("int"), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def might_match(
    keys: DataFrame, n_keys: int | None = None, values: Sequence[Column] = ()
) -> Column:
    """A condition that is true wherever a row's columns equal a row of `keys`, and false for most others.

    This is a Bloom filter of at most 16 MB, however many keys there are. A crowded one passes more
    rows but never loses any, so an exact join has to follow. The columns must have the same names
    and types on both sides, unless `values` gives expressions of those types to look up instead.
    Without `n_keys`, the filter is sized by the table's estimated bytes.
    """
    n_keys = (
        estimated_bytes(keys) // _STORED_BYTES_PER_KEY if n_keys is None else n_keys
    )
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    columns = [quoted(name) for name in keys.columns]
    word, bits = _bloom_word_and_mask(columns, n_words)
    in_order = sort_array(collect_list(struct("place", "bits")))["bits"]
    words = (
        keys.select(word.alias("place"), bits.alias("bits"))
        .union(keys.sparkSession.range(n_words).selectExpr("int(id)", "0L"))
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(expr(f"place DIV {_WORDS_PER_BLOCK} AS block"))
        .agg(in_order.alias("bits"))
        .toDF("place", "bits")
        .agg(flatten(in_order))
        .scalar()
    )
    word, bits = _bloom_word_and_mask(values or columns, n_words)
    # A filter computes an expression anew wherever it is named, so the bits are named only once.
    return bitwise_not(get(words, word)).bitwiseAND(bits) == 0
