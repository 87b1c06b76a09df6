"""Near duplicates by SimHash fingerprints, linked through the values one bit away.

A fingerprint is looked up under itself and every value that differs from it in one bit. Both of two fingerprints do so and meet half-way, so all
pairs within two bits share a key, and a key holds at most 65 different fingerprints however many
near copies there are. Found matches are verified by their complete distance. Copies with one
fingerprint take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from basketlake.llm.components import components
from basketlake.llm.text import or_empty, settle
from basketlake.llm.words import parts

SEED = 42
MAX_DISTANCE = 2


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number.

    Words lie between ASCII white space, A-Z lower-cased. A text of fewer words is one shingle;
    one without words has fingerprint 0. Long texts are read in parts, so memory stays small beside the text.
    """
    votes, total, words = np.zeros(64, dtype=np.int64), 0, []
    for part in parts(text):
        # The last words of a part begin the shingles that reach into the next one.
        words = words[max(0, len(words) - shingle_words + 1) :] if total else words
        words += part.encode().lower().split()
        if len(words) >= shingle_words:
            total += _vote(words, shingle_words, votes)
    if not total and words:
        total = _vote(words, len(words), votes)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def _vote(words: list[bytes], shingle_words: int, votes: np.ndarray) -> int:
    """Add the bits of all shingles' hashes to ``votes``; returns the number of shingles."""
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = b"".join([xxh64_digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[shingle_words - 1 :])])
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    for first in range(0, len(rows), 1 << 16):
        votes += np.unpackbits(rows[first : first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return len(rows)


def fingerprints(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """(doc_id, fingerprint long) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    frame = documents.select(F.col(id_column).alias("doc_id"), or_empty(F.col(text_column)).alias("text"))
    kind = frame.schema["doc_id"].dataType.simpleString()
    return frame.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows of (node, fingerprint) within two bits of each other."""
    flips = F.array(*[F.lit(flip).cast("long") for flip in (0, *(1 << bit for bit in range(63)), -(1 << 63))])
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each row becomes 65, so the few partitions of a small table are dealt out first.
    table = nodes.repartition(tasks).select("node", "fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"), F.struct("node", "fingerprint").alias("entry")
    )
    matches = (
        table.groupBy("key")
        .agg(F.collect_list("entry").alias("entries"))
        .where(F.size("entries") > 1)
        .select(F.array_min("entries").alias("first"), F.explode("entries").alias("other"))
    )
    distance = F.bit_count(F.col("first.fingerprint").bitwiseXOR(F.col("other.fingerprint")))
    return matches.where((distance <= MAX_DISTANCE) & (F.col("first.node") != F.col("other.node"))).select(
        F.col("other.node").alias("a"), F.col("first.node").alias("b")
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per document: doc_id, fingerprint long, component_id.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest id that links lead to, a document's own included. All texts without words have
    fingerprint 0 and are linked like any other. Repeated rows stay; rows with a null id keep
    their fingerprint's component, which is null if all its ids are. An empty table gives no rows.
    """
    found = settle(fingerprints(documents, id_column, text_column, shingle_words))
    nodes = settle(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = components(links(nodes.where("node is not null")))
    named = nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
