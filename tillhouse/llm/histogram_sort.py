"""Histogram sort: split a key space into ranges of near-equal weight, then shuffle the rows once.

No sampling is used. Each round computes the exact weight between candidate boundaries across all
partitions, and refines the probes only around splitters that are still outside the tolerance. The
result therefore depends only on the data, and a retried task sends every row to the same partition.
Only DataFrame functions are used, and each round collects a few dozen rows per range.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.storage import materialize_to_scratch

RANGE_BYTES = 8 << 20
MAX_RANGES = 20_000
_PROBES_PER_SPLITTER = 16


class Splitter(NamedTuple):
    """The inclusive upper bound of a range, and the number of rows at or below it."""

    key: int
    rows_below: int


class _Bin(NamedTuple):
    low: int
    high: int
    n_rows: int
    weight: int
    heaviest_row: int
    rows_below: int
    weight_below: int

    def miss(self, target: float) -> float:
        """Return the distance from the target cumulative weight to the nearest bin edge."""
        return min(target - self.weight_below, self.weight_below + self.weight - target)

    def nearest_edge(self, target: float) -> Splitter:
        if target - self.weight_below < self.weight / 2 and self.low > -(2**63):
            return Splitter(self.low - 1, self.rows_below)
        return Splitter(self.high, self.rows_below + self.n_rows)

    def is_one_group(self, group_bits: int) -> bool:
        return self.low >> group_bits == self.high >> group_bits

    def probes(self, n_probes: int, group_bits: int) -> set[int]:
        """Return the bin edges and evenly spaced interior keys, aligned to group ends if the bin spans several groups."""
        shift = 0 if self.is_one_group(group_bits) else group_bits
        first = self.low >> shift
        last = self.high >> shift
        interior_keys = {
            ((first + (last - first) * step // n_probes + 1) << shift) - 1
            for step in range(n_probes)
        }
        return interior_keys | {max(self.low - 1, -(2**63)), self.high}


def array_literal(values: Sequence[int]) -> Column:
    """Return a list of integers as a single constant expression, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than the key, using binary search."""
    boundary_array = array_literal(boundaries)
    strides = [
        2**power for power in reversed(range(max(len(boundaries), 1).bit_length()))
    ]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) < key, acc + stride
        ).otherwise(acc),
    )


class KeyHistogram:
    """The distribution of a non-negative weight over a non-null integer key."""

    def __init__(self, rows: DataFrame, key: Column, weight: Column):
        """`rows` is scanned once per round, so it should be a narrow, materialized table."""
        self._rows = rows.select(key.alias("key"), weight.cast("long").alias("weight"))
        self._whole = next(iter(self._count([])), _Bin(0, 0, 0, 0, 0, 0, 0))

    def _count(self, probes: Sequence[int]) -> list[_Bin]:
        bin_stats = (
            self._rows.groupBy(count_below(col("key"), probes).alias("bin"))
            .agg(
                F.min("key"), F.max("key"), count("*"), F.sum("weight"), F.max("weight")
            )
            .drop("bin")
        )
        bins, rows_below, weight_below = [], 0, 0
        for row in sorted(bin_stats.collect()):
            bins.append(_Bin(*row, rows_below, weight_below))
            rows_below += bins[-1].n_rows
            weight_below += bins[-1].weight
        return bins

    def ranges_needed(self, range_weight: int) -> int:
        """Return the number of ranges of `range_weight` needed, capped at `MAX_RANGES` even if that makes them larger."""
        return min(max(math.ceil(self._whole.weight / range_weight), 1), MAX_RANGES)

    def splitters(
        self, n_ranges: int, tolerance: float, group_bits: int = 0
    ) -> list[Splitter]:
        """Return the splitters that divide the keys into `n_ranges` ranges of near-equal weight.

        A splitter deviates from its target by at most `tolerance` times the range weight, or by half the
        maximum row weight. Keys that differ only in their lowest `group_bits` bits are split across ranges
        only when needed to meet that bound. Rows with the same key are never split.
        """
        range_weight = self._whole.weight / n_ranges
        targets = [range_weight * i for i in range(1, n_ranges)]

        def has_converged(target: float, target_bin: _Bin) -> bool:
            allowed_error = (
                self._whole.heaviest_row / 2
                if target_bin.is_one_group(group_bits)
                else 0
            )
            return target_bin.low == target_bin.high or target_bin.miss(target) <= max(
                allowed_error, tolerance * range_weight
            )

        bin_by_target = dict.fromkeys(targets, self._whole)
        while pending_targets := [
            target
            for target in targets
            if not has_converged(target, bin_by_target[target])
        ]:
            probes = set()
            for coarse_bin, n_targets in Counter(
                bin_by_target[target] for target in pending_targets
            ).items():
                probes |= coarse_bin.probes(
                    n_targets * _PROBES_PER_SPLITTER, group_bits
                )
            bins = self._count(sorted(probes))
            for target in pending_targets:
                bin_by_target[target] = bins[
                    bisect_right(bins, target, key=lambda b: b.weight_below) - 1
                ]
        return sorted(bin_by_target[target].nearest_edge(target) for target in targets)


def with_id_ranges(rows: DataFrame, upper_bounds: Sequence[int]) -> DataFrame:
    """Add each doc_id's `first_range` and `n_ranges`, which exceeds 1 if the id is the upper bound of several ranges."""
    bound_counts = Counter(upper_bounds)
    is_upper_bound = get(array_literal(upper_bounds), "first_range") == col("doc_id")
    bound_count = get(
        array_literal([bound_counts[bound] for bound in upper_bounds]), "first_range"
    )
    with_first_range = rows.withColumn(
        "first_range", count_below(col("doc_id"), upper_bounds)
    )
    return with_first_range.withColumn(
        "n_ranges", when(is_upper_bound, bound_count).otherwise(1).cast("int")
    )


def range_partition_by_id(
    texts: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Range-partition rows from `select_id_and_text` into near-equal byte sizes, sorted by id, then text hash.

    Adds the partition index as `range_no`. A skewed id larger than one range, as the null id may be, is the
    upper bound of several consecutive ranges. Its rows are spread across them, which can double their size.
    """
    sizes = materialize_to_scratch(
        texts.select("doc_id", (octet_length("text") + 8).alias("size")), "sizes"
    )
    histogram = KeyHistogram(sizes, col("doc_id"), col("size"))
    n_ranges = histogram.ranges_needed(range_bytes)
    boundaries = [
        splitter.key for splitter in histogram.splitters(n_ranges, tolerance=0.1)
    ]
    return (
        with_id_ranges(texts, boundaries)
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 32) / 2**32)
        .selectExpr(
            "doc_id", "text", "draw", "first_range + int(draw * n_ranges) AS range_no"
        )
        .repartitionById(n_ranges, "range_no")
        .sortWithinPartitions("doc_id", "draw", "text")
        .drop("draw")
    )
