"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be merged with `hll_union_agg`.

    Values are hashed first, since the sketch ignores empty strings and supports only a few types.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)
