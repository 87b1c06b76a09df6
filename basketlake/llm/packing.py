"""Pack tokenised documents into sequences of a fixed length by exact complements.

Only the number of pieces of each length matters for the plan, so it is made once from that
histogram, whatever the number of documents: a pattern is a set of lengths that share a sequence
and how often it is used. Patterns that fill a sequence exactly come first, then best fit takes
the rest. Each pattern uses up a length, so there are a few thousand at most; they are broadcast,
and each piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlake.llm.text import or_empty, settle

CAPACITY = 2048
END_ID = 0
BUCKET_ROWS = 20_000
REMEMBERED_WORDS = 400_000
#: Latin letters whose lower case is one character, then ASCII marks; an apostrophe or a < may join them.
_PLAIN = re.compile(r"([a-zß-öø-ÿā-ſ]*)([!-&(-/:;=-@\[-`{-~]*)")
PIECE = "piece int, start long, length long, ids_crc32 long"


def _exact_fill(have: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; the largest ones are taken first."""
    if have[gap]:
        return (gap,)
    pairs = lambda rest: np.flatnonzero(have[1 : rest // 2 + 1] & have[rest - 1 : rest - rest // 2 - 1 : -1][: rest // 2])
    if gap > 1 and len(found := pairs(gap)):
        return gap - 1 - int(found[0]), int(found[0]) + 1
    for third in np.flatnonzero(have[:gap])[::-1].tolist():
        if third < gap - 1 and len(found := pairs(gap - third)):
            return third, gap - third - 1 - int(found[0]), int(found[0]) + 1
    return None


def _best_fit(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """The largest available length that fits, as often as it does, then the next one."""
    found = []
    for length in np.flatnonzero(left[: gap + 1])[::-1].tolist():
        copies = min(gap // length, int(left[length]))
        found += [length] * copies
        gap -= length * copies
    return tuple(found)


def plan(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Patterns and how often each is used; counts[n] pieces have length n, the last is the capacity.

    >>> plan(np.array([0, 1, 0, 1, 2]))
    [(Counter({4: 1}), 2), (Counter({3: 1, 1: 1}), 1)]
    """
    left, capacity, patterns = counts.astype(np.int64).copy(), len(counts) - 1, []

    def use(lengths: tuple[int, ...]) -> bool:
        pattern = Counter(lengths)
        times = min(int(left[n]) // k for n, k in pattern.items())
        if times:
            for n, k in pattern.items():
                left[n] -= times * k
            patterns.append((pattern, times))
        return times > 0

    for length in range(capacity, 0, -1):
        if length == capacity:
            left[length] and use((length,))
        while left[length]:
            have = left > 0
            fill = _exact_fill(have, capacity - length) if length < capacity else None
            if fill and use((length, *fill)):
                continue
            # A length that the filling needs more often than it is left is set aside for this search.
            short = [n for n, k in Counter((length, *(fill or ()))).items() if left[n] < k]
            have[short] = False
            fill = _exact_fill(have, capacity - length) if short and length < capacity else None
            if not fill or not use((length, *fill)):
                break
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = _best_fit(left, capacity - length)
            left[length] += 1
            use((length, *fill)) or use((length,))
    return patterns


class Places(NamedTuple):
    """For each length and rank from ``keys`` on: ``each`` pieces to a sequence, from ``sequence`` and ``offset``."""

    keys: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


_RANKS = 1 << 44


def places(patterns: list[tuple[Counter, int]]) -> Places:
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length * _RANKS + used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return Places(*np.array(sorted(rows) or np.zeros((0, 4)), dtype=np.int64).T)


class WordIds(dict):
    """Token ids of words between white space, as the bytes of unsigned 32-bit numbers.

    The tokenizer must treat such words on their own, as those that drop white space do. If it also
    ignores case and parts letters from marks, a word is put together from these parts, which are
    fewer than the words and go straight to the model. The latest words are remembered.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text,)]
        self.symbols = {c: split(chr(c))[0][0] for c in (*range(0xDF, 0xF7), *range(0xF8, 0x180))}
        ids = self._encode("Wörd,!")
        self.parts = ids == self._encode("wörd,!") == self._model("wörd") + self._model(",!")

    def _encode(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _model(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.symbols))]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        plain = self.parts and _PLAIN.fullmatch(text.lower())
        if not plain:
            found = self._encode(text)
        elif text in plain.groups():
            found = self._model(text)
        else:
            found = b"".join([self[part.encode()] for part in plain.groups() if part])
        self[word] = found
        return found


def pieces(
    documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, end it with id 0, and cut only what is longer than ``capacity``.

    See :class:`WordIds` for what the tokenizer must do. A null text counts as empty.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        known, end = WordIds(Tokenizer.from_str(vocabulary.value)), END_ID.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows, found = batch.slice(first, 256), []
                for row, text in enumerate(rows.column("text")):
                    ids = b"".join([known[word] for word in text.as_py().encode().split()]) + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        found.append((row, piece, start, len(part) // 4, crc32(part)))
                source, *columns = (np.array(x, dtype=np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(source)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    frame = documents.select(F.col(id_column).alias("doc_id"), or_empty(F.col(text_column)).alias("text"))
    return frame.mapInArrow(run, f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``; sequences are gapless from 0.

    ``cut`` has the columns of :func:`pieces`. Equal rows are packed each; an empty table gives no
    rows. Ranks within a length are counted in buckets, so a length that most pieces share is not
    ranked by one task.
    """
    cut = settle(cut)
    buckets = cut.count() // BUCKET_ROWS + 1
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = settle(cut.groupBy("length", "bucket").agg(F.count("*").alias("rows")))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, rows in sizes.groupBy("length").agg(F.sum("rows")).collect():
        histogram[length] = rows
    table = cut.sparkSession.sparkContext.broadcast(places(plan(histogram)))
    before = F.sum("rows").over(Window.partitionBy("length").orderBy("bucket")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = (
        cut.withColumn("within", within)
        .join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
        .select(*cut.drop("bucket").columns, (F.col("before") + F.col("within") - 1).alias("rank"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = table.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            key = length * _RANKS + batch.column("rank").to_numpy()
            at = np.searchsorted(place.keys, key, "right") - 1
            rank = key - place.keys[at]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                    pa.array(place.sequence[at] + rank // place.each[at]),
                    pa.array(place.offset[at] + rank % place.each[at] * length),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = cut.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(run, f"doc_id {kind}, {PIECE}, sequence_id long, offset long")
