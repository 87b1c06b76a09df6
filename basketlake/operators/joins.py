"""Joins against lookup tables whose size is checked before broadcasting.

A lookup side is broadcast when its row count times the width of its columns
proves it small. A larger one is measured and broadcast in parts, since
shuffling a wide fact costs far more than sending a master table to every
worker. Only beyond a number of parts does the join shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Estimated bytes above which a lookup side is never broadcast by this helper.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Parts of that size in which a lookup side is broadcast at most.
MOST_PARTS = 8
# Bytes taken for a value of a type without a fixed width.
VARIABLE_WIDTH = 64


def row_bytes(frame: DataFrame) -> int:
    """Estimated bytes of one row: 8 for each fixed-width value, more for text and arrays."""
    variable = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    return sum(VARIABLE_WIDTH if isinstance(f.dataType, variable) else 8 for f in frame.schema.fields)


def broadcast_if_small(
    lookup: DataFrame,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_upper_bound: int | None = None,
) -> DataFrame:
    """Mark ``lookup`` for broadcast when it is estimated at ``max_bytes`` or less.

    ``rows_upper_bound`` lets a caller pass a bound it already knows (for
    example the row count of the table a unique-key join came from), which
    saves the count.
    """
    rows = rows_upper_bound if rows_upper_bound is not None else lookup.count()
    return F.broadcast(lookup) if rows * row_bytes(lookup) <= max_bytes else lookup


def measured_bytes(frame: DataFrame) -> int:
    """Bytes of all rows: the length of each text, and 16 for every value's place and padding."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in frame.schema.fields if isinstance(f.dataType, T.StringType)]
    width = sum(texts, F.lit(16 * len(frame.columns)).cast("long"))
    return frame.agg(F.sum(width)).first()[0] or 0


def left_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_upper_bound: int | None = None,
) -> DataFrame:
    """Left join of a fact to a lookup keyed uniquely on ``on``."""
    rows = rows_upper_bound if rows_upper_bound is not None else lookup.count()
    if rows * row_bytes(lookup) <= max_bytes:
        return facts.join(F.broadcast(lookup), on=on, how="left")
    parts = -(-measured_bytes(lookup) // max(max_bytes, 1))
    if parts > MOST_PARTS:
        return facts.join(lookup, on=on, how="left")
    return _lookup_in_parts(facts, lookup, on, max(parts, 1))


def _lookup_in_parts(facts: DataFrame, lookup: DataFrame, on: str, parts: int) -> DataFrame:
    """The join as one broadcast join for each part; a key is in one part, which gives its attributes."""
    attributes = [c for c in lookup.columns if c != on]
    names = [f"_lookup_{n}" for n in range(parts)]
    for n, name in enumerate(names):
        part = lookup.where(F.pmod(F.xxhash64(on), F.lit(parts)) == n).select(on, F.struct(*attributes).alias(name))
        facts = facts.join(F.broadcast(part), on=on, how="left")
    found = F.coalesce(*names)
    return facts.withColumns({c: found[c] for c in attributes}).drop(*names)
