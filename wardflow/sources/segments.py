"""Compaction and data skipping for tables built from many small, key-sorted segments.

Two techniques keep costs low as a table grows: the newest segments are compacted once they
approach the size of the preceding segment, and lookups push their keys down to the scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.values import any_of
from wardflow.schemas import TIMESTAMP

# Compaction skips a segment that exceeds this multiple of the total size of all newer segments.
GROWTH_FACTOR = 4

# Maximum number of lookup keys collected to the driver, and of ranges they are grouped into.
LISTED_KEYS = 4096
KEY_RANGES = 64


def select_segments_to_merge(
    segment_sizes: Mapping[str, int], incoming_count: int
) -> list[str]:
    """Select segments to merge with the incoming rows. ``segment_sizes`` is ordered oldest first.

    Both the segment count and write amplification grow logarithmically with table size.
    """
    to_merge = []
    for name, size in reversed(segment_sizes.items()):
        if size > GROWTH_FACTOR * incoming_count:
            break
        to_merge.append(name)
        incoming_count += size
    return to_merge


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in ``keys_df``, using predicate pushdown.

    Parquet skips the row groups and pages of a sorted file that fall outside every range. Only the
    lowest ``LISTED_KEYS`` keys are collected; a final open-ended range covers any others.
    """
    column = F.col(key)
    is_timestamp = keys_df.schema[key].dataType == TIMESTAMP

    def to_literal(value: str | int) -> Column:
        return F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)

    distinct_keys = keys_df.select(
        (F.unix_micros(key) if is_timestamp else column).alias(key)
    ).distinct()
    lowest_keys = [value for (value,) in distinct_keys.orderBy(key).take(LISTED_KEYS)]
    non_null_keys = [value for value in lowest_keys if value is not None]
    chunks = batched(non_null_keys, math.ceil(len(non_null_keys) / KEY_RANGES) or 1)
    predicates = [
        column.between(to_literal(chunk[0]), to_literal(chunk[-1])) for chunk in chunks
    ]
    if len(lowest_keys) == LISTED_KEYS:
        predicates.append(column > to_literal(non_null_keys[-1]))
    if None in lowest_keys:
        predicates.append(column.isNull())
    return df.filter(any_of(predicates))
