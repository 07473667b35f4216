"""Label values by threshold, sign or membership in a short fixed list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def label_by_threshold(value: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the label of the highest threshold the value strictly exceeds, or null if there is none."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *[when(value > thresholds[label], label) for label in sorted_labels]
    )


def label_by_sign(value: Column, positive: str, negative: str) -> Column:
    """Return the `positive` or `negative` label by sign, or null if the value is zero or null."""
    return when(value > 0, positive).when(value < 0, negative)


def label_by_membership(
    value: Column, values_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label whose list contains the value, or null if there is none."""
    return coalesce(
        *[when(value.isin(*values), label) for label, values in values_by_label.items()]
    )
