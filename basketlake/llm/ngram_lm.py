"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Training counts words exactly and longer n-grams approximately. An n-gram whose count reaches
level q of ``LEVELS`` is in the Bloom filter q times, each time with the level mixed into its
hash; a reader probes level 1, 2, ... until one is missing. The filter never reports less than
the level stored, and more only by a false positive.

Any word of the vocabulary may falsely seem to follow a history, so even rare errors would outweigh the
true followers of a rare word. Level 1 therefore takes more probes than the others, about one absent
n-gram in 11,000 passes it, and what is found after a history counts only by the share that its
occurrences have beside the expected false ones. So the chances of all next words sum to one at most.

Memory is bounded at every size: n-grams are dealt by hash into segments of about
``SEGMENT_BYTES`` of text, each counted and turned into bits by one task, and the segments are
broadcast in parts of at most ``broadcast_bytes``, which pass through the driver in small pieces. A corpus whose model fits one part is scored in
one pass; otherwise each pass adds what its part knows about each token and writes the texts again,
so give large corpora parts as large as a worker's memory allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.lake.storage import written_once
from basketlake.llm.text import or_empty, settle
from basketlake.llm.words import NOT_SPACE, Block, blocks, hashes, mix, words

SEGMENT_BYTES = 16 << 20
BROADCAST_BYTES = 256 << 20
#: What the driver holds of a part at a time.
PIECE_BYTES = 16 << 20
COUNTED_TOGETHER = 2_000_000
BITS_PER_PROBE = 2
#: Probes of level 1, which absent n-grams must pass, and of each further level.
FIRST_PROBES = 10
PROBES = 4
FILLED = 1 - np.exp(-1 / BITS_PER_PROBE)
#: The different words that follow a history grow as this power of how often it occurs.
FOLLOWERS_POWER = 0.8
#: Smallest count of each level; an n-gram is taken to have the smallest count of its level.
LEVELS = np.append(0, np.unique(np.round(2.0 ** (np.arange(120) / 2)).astype(np.int64)))
END = np.uint64(0x5851F42D4C957F2D)
_THREE = np.uint64(3)


class Tokens(NamedTuple):
    """Hashes of the words of each text and its end; ``position`` counts from 0 in each text."""

    hashes: np.ndarray
    position: np.ndarray
    offsets: np.ndarray


def tokens(block: Block) -> Tokens:
    found = words(block, NOT_SPACE)
    lengths = found.counts + 1
    offsets = np.append(0, np.cumsum(lengths))
    values = np.full(offsets[-1], END)
    inner = np.ones(offsets[-1], dtype=bool)
    inner[offsets[1:] - 1] = False
    values[inner] = hashes(block, found)
    return Tokens(values, np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets)


def ngrams(text: Tokens, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Key of the n-gram that ends at each token, and whether it lies in one text, for n = 2, 3, ...

    The end of the text before stands for the start of a text, so a first word has a history.
    """
    key = text.hashes
    for n in range(2, order + 1):
        key = mix(np.append(END, key[:-1]) * _THREE + text.hashes)
        yield key, text.position >= n - 2


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """Segments are ranges of keys, so sorted segments in order are sorted as a whole."""
    return ((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _probes(level: int) -> range:
    return range(FIRST_PROBES if level == 1 else PROBES)


def _bit(keys: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    shift = np.uint64((level * FIRST_PROBES + probe + 1) * int(END) % 2**64)
    return mix(keys + shift) % size


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count(order: int, segments: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the n-grams of a few megabytes of text at a time, packed by segment."""

    def packed(word: bool, found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        edges = np.searchsorted(segment_of(keys, segments), np.arange(segments + 1))
        filled = np.flatnonzero(np.diff(edges))
        pack = lambda values: pa.array([values[edges[s] : edges[s + 1]].tobytes() for s in filled], pa.binary())
        return pa.RecordBatch.from_pydict(
            {
                "segment": pa.array(filled, pa.int64()),
                "word": pa.array([word] * len(filled), pa.bool_()),
                "keys": pack(keys),
                "counts": pack(counts.astype(np.int64)),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, longer = [], []
        for batch in batches:
            for block in blocks(batch.column(0)):
                text = tokens(block)
                single.append(text.hashes)
                longer += [key[whole] for key, whole in ngrams(text, order)]
                if sum(map(len, longer)) > COUNTED_TOGETHER:
                    yield packed(True, single)
                    yield packed(False, longer)
                    single, longer = [], []
        if single:
            yield packed(True, single)
            yield packed(False, longer)

    return run


def _build(table: pa.Table) -> pa.Table:
    """The segment's sorted words with counts, or the bits that hold its longer n-grams."""
    keys, counts = _tally(
        [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["keys"]],
        [np.frombuffer(x.as_py(), dtype=np.int64) for x in table["counts"]],
    )
    word = table["word"][0].as_py()
    data, distinct, total = keys, len(keys), int(counts.sum())
    if not word:
        levels = np.searchsorted(LEVELS, counts, "right") - 1
        probes = len(levels) * FIRST_PROBES + int(levels.sum() - len(levels)) * PROBES
        size = np.uint64(max(64, probes * BITS_PER_PROBE) // 8 * 8)
        bits = np.zeros(int(size), dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            held = keys[levels >= level]
            for probe in _probes(level):
                bits[_bit(held, level, probe, size)] = True
        data, counts = np.packbits(bits), counts[:0]
    return pa.table(
        {
            "segment": [table["segment"][0].as_py()],
            "word": [word],
            "data": pa.array([data.tobytes()], pa.binary()),
            "counts": pa.array([counts.tobytes()], pa.binary()),
            "distinct": [distinct],
            "total": [total],
        }
    )


class Model(NamedTuple):
    """``segments`` holds the tables; the numbers describe the training texts."""

    segments: DataFrame
    n_segments: int
    order: int
    total: int
    distinct: int
    texts: int


def train(documents: DataFrame, text_column: str = "text", order: int = 2) -> Model:
    """Count the n-grams of all texts; a null text counts as empty and has only its end."""
    texts = documents.select(or_empty(F.col(text_column)).alias("text"))
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    n_segments = size // SEGMENT_BYTES + 1
    segments = written_once(
        texts.mapInArrow(_count(order, n_segments), "segment long, word boolean, keys binary, counts binary")
        .groupBy("segment", "word")
        .applyInArrow(_build, "segment long, word boolean, data binary, counts binary, distinct long, total long"),
        "language-model",
        "segment",
    )
    total, distinct = segments.where("word").agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))
    ).first()
    return Model(segments, n_segments, order, total, distinct, rows)


class Part(NamedTuple):
    """Segments first to last (exclusive): sorted words with counts, and bits with an offset each."""

    first: int
    last: int
    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    offsets: np.ndarray


def load_part(model: Model, first: int, last: int) -> Part:
    held = model.segments.where(F.col("segment").between(first, last - 1))
    join = lambda column: b"".join(x.as_buffer() for x in column)
    singles = held.where("word").toArrow().sort_by("segment")
    counts = np.frombuffer(join(singles["counts"]), dtype=np.int64)
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    words_held = np.frombuffer(join(singles["data"]), dtype=np.uint64)
    del singles
    filters = held.where("not word").toArrow().sort_by("segment")
    lengths = np.zeros(last - first, dtype=np.int64)
    lengths[filters["segment"].to_numpy() - first] = [len(x.as_buffer()) for x in filters["data"]]
    bits = np.frombuffer(join(filters["data"]), dtype=np.uint8)
    return Part(first, last, words_held, counts, bits, np.append(0, np.cumsum(lengths)))


def segment_bytes(model: Model) -> dict[int, int]:
    sizes = model.segments.groupBy("segment").agg(F.sum(F.length("data") + F.length("counts")))
    return dict(sizes.toPandas().to_numpy().tolist())


def ranges(sizes: dict[int, int], first: int, end: int, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of the segments from ``first`` to ``end`` (exclusive) with at most ``most`` bytes, or of one segment."""
    while first < end:
        last, held = first + 1, sizes.get(first, 0)
        while last < end and held + sizes.get(last, 0) <= most:
            held += sizes.get(last, 0)
            last += 1
        yield first, last
        first = last


def level_of(keys: np.ndarray, part: Part, segments: int) -> np.ndarray:
    """The highest level at which all probes up to it find their bits; 0 outside the part."""
    found = np.zeros(len(keys), dtype=np.uint8)
    segment = segment_of(keys, segments).astype(np.int64)
    live = np.flatnonzero((segment >= part.first) & (segment < part.last))
    start = part.offsets[segment[live] - part.first]
    size = (part.offsets[segment[live] - part.first + 1] - start) * 8
    live, start, size = live[size > 0], start[size > 0], size[size > 0].astype(np.uint64)
    for level in range(1, len(LEVELS)):
        for probe in _probes(level):
            bit = _bit(keys[live], level, probe, size).astype(np.int64)
            hit = (part.bits[start + (bit >> 3)] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            live, start, size = live[hit], start[hit], size[hit]
        if not len(live):
            break
        found[live] = level
    return found


def _record(order: int) -> np.dtype:
    return np.dtype([("count", "<i8"), ("levels", "u1", (order - 1,))])


def _known(text: Tokens, pieces: list[Part], model: Model, found: np.ndarray) -> None:
    """Add what the pieces of a part know to each token's record."""
    keys, inverse = np.unique(text.hashes, return_inverse=True)
    segment = segment_of(keys, model.n_segments).astype(np.int64)
    counts = np.zeros(len(keys), dtype=np.int64)
    for piece in pieces:
        here = slice(*np.searchsorted(segment, [piece.first, piece.last]))
        if len(piece.words) and here.start < here.stop:
            at = np.minimum(np.searchsorted(piece.words, keys[here]), len(piece.words) - 1)
            counts[here] = np.where(piece.words[at] == keys[here], piece.counts[at], 0)
    found["count"] += counts[inverse]
    for n, (keys, whole) in enumerate(ngrams(text, model.order)):
        for piece in pieces:
            found["levels"][:, n] |= np.where(whole, level_of(keys, piece, model.n_segments), 0).astype(np.uint8)


def next_chance(
    levels: np.ndarray, history: np.ndarray, chance: np.ndarray, distinct: int, strength: float
) -> np.ndarray:
    """Chance of a word after a history that occurs ``history`` times, smoothed towards its lower-order ``chance``.

    ``levels`` is what the filter finds for history and word. Each true follower is reported a level too high
    at times, and ``distinct`` words each seem to follow now and then; both are taken off on average.
    """
    falsely_found = distinct * FILLED**FIRST_PROBES
    count = LEVELS[levels] * (1 - FILLED**PROBES) * history / (history + falsely_found)
    weight = strength * np.maximum(history, 1.0) ** FOLLOWERS_POWER
    return (count + weight * chance) / (np.maximum(history, count) + weight)


def _scores(text: Tokens, found: np.ndarray, model: Model, strength: float) -> dict[str, np.ndarray]:
    starts = text.offsets[:-1]
    chance = (found["count"] + 0.5) / (model.total + 0.5 * (model.distinct + 1))
    base = np.add.reduceat(np.log10(chance), starts)
    history = np.append(model.texts, found["count"][:-1])
    history[starts] = model.texts
    for n in range(model.order - 1):
        levels = found["levels"][:, n]
        chance = np.where(text.position >= n, next_chance(levels, history, chance, model.distinct, strength), chance)
        history = np.append(0, LEVELS[levels][:-1])
    return {
        "n_tokens": np.diff(text.offsets),
        "n_known": np.add.reduceat((found["count"] > 0).astype(np.int64), starts),
        "base_score": base,
        "score": np.add.reduceat(np.log10(chance), starts),
    }


def _pass(
    part: list[Broadcast], model: Model, last: bool, strength: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Look every text up in one part; the last part's pass scores, the others keep text and records."""
    model = model._replace(segments=None)
    record = np.dtype([("count", "<i8"), ("levels", "u1", (model.order - 1,))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [piece.value for piece in part]
        for batch in batches:
            for block in blocks(batch.column("text"), size=1 << 20):
                rows = batch.slice(block.first, len(block.offsets) - 1)
                text = tokens(block)
                found = np.zeros(len(text.hashes), dtype=record)
                before = b"".join(x.as_buffer() for x in rows.column("found") if x.is_valid)
                if before:
                    found[:] = np.frombuffer(before, dtype=record)
                _known(text, pieces, model, found)
                if last:
                    columns = {name: pa.array(x) for name, x in _scores(text, found, model, strength).items()}
                else:
                    ends = pa.py_buffer((text.offsets * record.itemsize).astype(np.int32))
                    records = pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(found.tobytes())])
                    columns = {"text": rows.column("text"), "found": records}
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), **columns})

    return run


RECORDS = "text string, found binary"
SCORES = "n_tokens long, n_known long, base_score double, score double"


def score(
    documents: DataFrame,
    model: Model,
    id_column: str = "doc_id",
    text_column: str = "text",
    strength: float = 5.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """One row per document: its id, n_tokens, n_known, base_score, score.

    Tokens are the words between ASCII white space, A-Z lower-cased, then one end. ``base_score``
    is the log10 probability under smoothed word counts; ``score`` is that under the n-gram model,
    where each order is smoothed towards the next lower one. Its share grows with ``strength`` and
    with the number of words that may follow the history. A null or empty text has only its end. Repeated rows and ids are
    scored each; an empty table gives no rows; other columns are ignored.
    """
    frame = documents.select(
        F.col(id_column).alias("id"), or_empty(F.col(text_column)).alias("text"), F.lit(None).cast("binary").alias("found")
    )
    kind = frame.schema["id"].dataType.simpleString()
    spark = documents.sparkSession
    sizes = segment_bytes(model)
    for first, end in ranges(sizes, 0, model.n_segments, broadcast_bytes):
        last = end == model.n_segments
        pieces = ranges(sizes, first, end, PIECE_BYTES)
        known = [spark.sparkContext.broadcast(load_part(model, *piece)) for piece in pieces]
        frame = frame.mapInArrow(_pass(known, model, last, strength), f"id {kind}, {SCORES if last else RECORDS}")
        if not last:
            frame = settle(frame)
    return frame.withColumnRenamed("id", id_column)
