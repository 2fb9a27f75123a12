"""Gathering aggregated rows into one row per key with an ordered list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_by_key(df: DataFrame, keys: list[str], sort_fields: list[str], item_fields: list[str],
                name: str) -> DataFrame:
    """One row per key with ``name``, an array of ``item_fields`` structs
    ordered by ``sort_fields`` (ascending; they must make the order total).

    Use on aggregated rows only: one key's list must fit in one task.
    """
    sortable = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort_fields)],
                        F.struct(*item_fields).alias("item"))
    ordered = F.sort_array(F.collect_list(sortable))
    return df.groupBy(*keys).agg(F.transform(ordered, lambda x: x["item"]).alias(name))
