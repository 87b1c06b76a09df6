"""How corpus filters overlap: what each removes, for every order in which they may run.

A text is judged once, as a set of failed filters. The sets are counted for each part of the corpus,
which leaves at most 2**5 counts a part, whatever its size. Orders are then compared on these counts:
the step at which an order removes a set is the smallest place of its filters in that order, a
min-plus product of the sets with the orders' places.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.exact_dedup import sha256
from basketlake.llm.text import or_empty, settle, sized_broadcast
from basketlake.llm.words import parts

#: A: few words, B: repeated words, C: capitals, D: signs of markup or code, E: copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def own_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits 0 to 3; words are parted by ASCII white space.

    >>> own_failures("Fine WORDS | and more")
    13
    """
    words, distinct, capitals, signs = 0, set(), 0, False
    for part in parts(text):
        data = part.encode()
        found = data.split()
        words += len(found)
        distinct.update(found)
        capitals += len(data) - len(data.translate(None, _CAPITALS))
        signs = signs or len(data.translate(None, _SIGNS)) < len(data)
    return (
        (words < MIN_WORDS)
        + 2 * (100 * len(distinct) < MIN_DISTINCT_PERCENT * words)
        + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * len(text))
        + 8 * signs
    )


def judge(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """For each document its id, ``part`` and ``failed``: the filters it fails, as bits in the order of ``FILTERS``.

    A null text or part counts as empty. A text is a copy if a smaller id has the identical text anywhere in
    the table, whatever filters that one fails. A null id is no copy, nor are repeated rows of one id. Other
    columns are ignored.
    """

    @F.arrow_udf("int")
    def own(texts: pa.Array) -> pa.Array:
        return pa.array([own_failures(text.as_py()) for text in texts], pa.int32())

    texts = documents.select(
        F.col(id_column).alias(id_column), or_empty(F.col(part_column)).alias("part"), or_empty(F.col(text_column)).alias("text")
    )
    judged = settle(texts.select(id_column, "part", sha256(F.col("text")).alias("digest"), own("text").alias("own")))
    repeated = settle(
        judged.groupBy("digest").agg(F.min(id_column).alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    copy = F.coalesce(F.col(id_column) > F.col("first"), F.lit(False)).cast("int")
    return judged.join(sized_broadcast(repeated), "digest", "left").select(
        id_column, "part", (F.col("own") + copy * 16).alias("failed")
    )


def compare_orders(failed: np.ndarray, weights: np.ndarray, filters: str = FILTERS) -> dict[str, np.ndarray]:
    """Counts for every order of the filters and every step, as arrays of (orders, steps).

    ``failed`` holds sets of filters as bits; ``weights`` has a row for each of them: documents, good ones,
    toxic ones.
    """
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    places = np.argsort(orders, axis=1)
    fails = (failed[:, None] >> np.arange(size) & 1).astype(bool)
    removed_at = np.where(fails[:, None, :], places, size).min(axis=2)
    order = np.arange(len(orders))
    removed = np.zeros((len(orders), size + 1, 3), dtype=np.int64)
    redundant = np.zeros((len(orders), size + 1), dtype=np.int64)
    np.add.at(removed, (order, removed_at), weights[:, None, :])
    for number in range(size):
        late = fails[:, number, None] & (places[:, number] > removed_at)
        np.add.at(redundant, (order, np.where(late, places[:, number], size)), weights[:, :1])
    lost = removed[:, :size]
    only = np.array([weights[failed == 1 << number, 0].sum() for number in range(size)])
    total = np.array([lost[order, places[:, number], 0].sum() for number in range(size)])
    return {
        "kept": weights[:, 0].sum() - np.cumsum(lost[:, :, 0], axis=1),
        "removed": lost[:, :, 0],
        "redundant": redundant[:, :size],
        "unique_fails": only[orders],
        "good_lost": lost[:, :, 1],
        "toxic_lost": lost[:, :, 2],
        "shapley": total[orders],
    }


def interactions(judged: DataFrame) -> DataFrame:
    """For each part, order and step: what the step's filter removes and what others had removed before.

    ``judged`` has a row for each document with ``part``, ``failed``, and booleans ``good`` and ``toxic``
    (null: no). ``redundant`` counts documents that fail the filter but were gone, ``unique_fails`` those that
    fail no other filter, and ``shapley`` is what the filter removes in all orders together. Each row counts,
    repeated ones too. An empty table gives no rows.
    """
    weights = judged.groupBy("part", "failed").agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    names, size = ["".join(order) for order in permutations(FILTERS)], len(FILTERS)

    def run(table: pa.Table) -> pa.Table:
        counts = np.stack([table[name].to_numpy() for name in ("rows", "good", "toxic")], axis=1)
        found = compare_orders(table["failed"].to_numpy(), counts)
        rows = len(names) * size
        return pa.table(
            {
                "part": pa.repeat(table["part"][0], rows),
                "filter_order": np.repeat(names, size).tolist(),
                "step": pa.array(np.tile(np.arange(1, size + 1), len(names)), pa.int32()),
                **{name: found[name].ravel() for name in _COUNTS},
            }
        )

    columns = ", ".join(f"{name} long" for name in _COUNTS)
    return weights.groupBy("part").applyInArrow(run, f"part string, filter_order string, step int, {columns}")
