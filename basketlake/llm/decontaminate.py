"""Find benchmark passages in training texts with suffix arrays over the training words.

Training texts are cut into shards of a few megabytes. Each shard gets a suffix array: its word
positions in the order of the words that follow them. The start of every benchmark suffix, the
window, is looked up there by binary search, which gives all places where it occurs word for
word. Positions that no benchmark window can match, because a word too near is in no benchmark
item, are left out of the array beforehand. A text's longest match is then searched among the places
of its windows, within one item at a time. Words and longer passages are compared by 64-bit hashes.

The benchmark is broadcast in blocks of at most ``BENCHMARK_BYTES`` of text, one pass for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty, settle
from basketlake.llm.words import ALPHANUMERIC, Block, blocks, hashes, mix, running_sums, span_hashes, words

BENCHMARK_BYTES = 16 << 20
TESTS_AT_ONCE = 1 << 18
_LAST = np.uint32(0xFFFFFFFF)


def _groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, laid out one after the other: each member's group and rank in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class Tests(NamedTuple):
    """Benchmark items as one row of word numbers, and their distinct windows.

    Word n of ``numbers`` lies in an item that ends before word ``stops[n]``. Distinct window i is
    ``lengths[i]`` words long and starts at each of places[bounds[i]:bounds[i + 1]]. ``item`` is the
    number of each word's item in ``names``; ``sums`` are the running sums of the word numbers.
    """

    window: int
    vocabulary: np.ndarray
    numbers: np.ndarray
    stops: np.ndarray
    item: np.ndarray
    names: np.ndarray
    sums: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def holding(self, windows: np.ndarray) -> np.ndarray:
        """All places of these windows in the benchmark, in order."""
        distinct = np.unique(windows)
        first = self.bounds[distinct]
        group, rank = _groups(self.bounds[distinct + 1] - first)
        return np.sort(self.places[first[group] + rank]).astype(np.int64)


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def test_windows(items: pa.Table, window: int) -> Tests:
    """Windows of ``window`` words of each (item_id, text); a shorter item is one window."""
    values, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for block in blocks(items["text"]):
        found = words(block, ALPHANUMERIC)
        values.append(hashes(block, found))
        counts.append(found.counts)
    values, counts = np.concatenate(values), np.concatenate(counts)
    vocabulary = np.unique(values)
    numbers = (np.searchsorted(vocabulary, values) + 1).astype(np.uint32)
    del values
    item, rank = _groups(counts)
    stops = np.cumsum(counts)[item]
    starts = np.flatnonzero((rank == 0) | (stops - np.arange(len(item)) >= window))
    lengths = np.minimum(window, stops[starts] - starts)
    sums = running_sums(mix(numbers.astype(np.uint64)))
    keys = span_hashes(sums, starts, lengths) ^ mix(lengths.astype(np.uint64))
    # Windows in the order of their first words are found faster in a sorted array.
    second = np.where(lengths > 1, numbers[np.minimum(starts + 1, len(numbers) - 1)], 0) if len(starts) else lengths
    order = np.lexsort((keys, second, numbers[starts]))
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(order)])
    names = np.array([name or "" for name in items["item_id"].to_pylist()], dtype=object)
    return Tests(
        window, vocabulary, numbers, stops.astype(np.int32), item.astype(np.int32), names, sums,
        lengths[order[first]], starts[order].astype(np.int32), np.append(first, len(order)),
    )


class Match(NamedTuple):
    """A passage of ``length`` words that a text from word ``start`` on shares with one item."""

    length: int
    start: int
    item: str


class Hits(NamedTuple):
    """Words per text, and for each text with matches its (start, end) spans, items and longest match."""

    counts: np.ndarray
    spans: dict[int, list[tuple[int, int]]]
    items: dict[int, set[str]]
    longest: dict[int, Match]


def longest_match(tests: Tests, sums: np.ndarray, places: np.ndarray, room: np.ndarray, found: np.ndarray) -> tuple[int, int, int]:
    """Length, place in the texts and place in the benchmark of the longest passage in one item.

    Window found[i] starts at ``places[i]`` of a text, with ``room[i]`` words up to one that no item
    has. A passage of n words holds one of n - 1, so the length is searched by halving, each time by
    the hashes of all passages of that length. Of equally long ones the first in the text counts.
    """
    own = tests.holding(found)
    space = tests.stops[own] - own

    def shared(length: int) -> tuple[int, int, int] | None:
        here, there = places[room >= length], own[space >= length]
        keys, first = np.unique(span_hashes(tests.sums, there, length), return_index=True)
        if not len(here) or not len(keys):
            return None
        wanted = span_hashes(sums, here, length)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        same = np.flatnonzero(keys[at] == wanted)
        if not len(same):
            return None
        best = same[np.argmin(here[same])]
        return length, int(here[best]), int(there[first[at[best]]])

    low, high = int(tests.lengths[found].max()), int(min(room.max(), space.max()))
    best = shared(high)
    if best:
        return best
    best = shared(low)
    while high - low > 1:
        middle = (low + high) // 2
        if longer := shared(middle):
            low, best = middle, longer
        else:
            high = middle
    return best


def _occurrences(tests: Tests, numbers: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in the texts, and where: a binary search in the array of the texts' suffixes."""
    suffixes = np.flatnonzero(room >= tests.lengths.min())
    if not len(suffixes):
        return suffixes, suffixes
    window = np.arange(tests.window)
    inside = window < room[suffixes][:, None]
    keys = _keys(np.where(inside, numbers[np.minimum(suffixes[:, None] + window, len(numbers) - 1)], 0))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    begins = np.zeros(len(tests.vocabulary) + 1, dtype=bool)
    begins[numbers[suffixes]] = True
    starts = tests.places[tests.bounds[:-1]].astype(np.int64)
    likely = np.flatnonzero(begins[tests.numbers[starts]])
    found, places = [], []
    for at in range(0, len(likely), TESTS_AT_ONCE):
        part = likely[at : at + TESTS_AT_ONCE]
        own = tests.numbers[np.minimum(starts[part][:, None] + window, len(tests.numbers) - 1)]
        inside = window < tests.lengths[part][:, None]
        first = np.searchsorted(keys, _keys(np.where(inside, own, 0)), "left")
        group, rank = _groups(np.searchsorted(keys, _keys(np.where(inside, own, _LAST)), "right") - first)
        found.append(part[group])
        places.append(suffixes[first[group] + rank])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *places])


def search(block: Block, tests: Tests) -> Hits:
    found = words(block, ALPHANUMERIC)
    hits = Hits(found.counts, {}, {}, {})
    total = len(found.starts)
    if not total or not len(tests.lengths):
        return hits
    values = hashes(block, found)
    numbers = np.minimum(np.searchsorted(tests.vocabulary, values), len(tests.vocabulary) - 1)
    numbers = np.where(tests.vocabulary[numbers] == values, numbers + 1, 0).astype(np.uint32)
    ends = np.cumsum(found.counts)
    unknown = np.append(np.flatnonzero(numbers == 0), total)
    stop = np.repeat(unknown, np.diff(np.append(-1, unknown)))[:total]
    room = np.minimum(stop, np.repeat(ends, found.counts)) - np.arange(total)
    test, place = _occurrences(tests, numbers, room)
    if not len(test):
        return hits
    sums = running_sums(mix(numbers.astype(np.uint64)))
    text = np.searchsorted(ends, place, "right")
    order = np.argsort(text, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
        t = int(text[part[0]])
        begin = int(ends[t] - found.counts[t])
        covered = np.zeros(int(found.counts[t]) + 2, dtype=np.int64)
        np.add.at(covered, place[part] - begin + 1, 1)
        np.add.at(covered, place[part] - begin + 1 + tests.lengths[test[part]], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0)).reshape(-1, 2)
        hits.spans[t] = [tuple(edge) for edge in edges.tolist()]
        hits.items[t] = set(tests.names[np.unique(tests.item[tests.holding(test[part])])])
        length, start, own = longest_match(tests, sums, place[part], room[place[part]], test[part])
        hits.longest[t] = Match(length, start - begin, tests.names[tests.item[own]])
    return hits


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that touch or overlap as one.

    >>> joined([(5, 9), (0, 2), (2, 4), (6, 7)])
    [(0, 4), (5, 9)]
    """
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


SPANS = "array<struct<start:long,end:long>>"
LONGEST = "struct<length:long,start:long,item:string>"
MATCHES = f"n_words long, spans {SPANS}, items array<string>, longest {LONGEST}"


def _find(tests: Broadcast, again: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the matches of one block of the benchmark; ``again`` keeps the text for the next one."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    longest_type = pa.struct([("length", pa.int64()), ("start", pa.int64()), ("item", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows = batch.slice(block.first, len(block.offsets) - 1)
                hits = search(block, tests.value)
                spans, items, longest = (rows.column(c).to_pylist() for c in ("spans", "items", "longest"))
                for i, found in hits.spans.items():
                    spans[i] = [{"start": a, "end": b} for a, b in joined([*((s["start"], s["end"]) for s in spans[i]), *found])]
                    items[i] = sorted({*items[i], *hits.items[i]})
                    before = Match(**longest[i]) if longest[i] else Match(0, 0, "")
                    longest[i] = min(before, hits.longest[i], key=lambda m: (-m.length, m.start, m.item))._asdict()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        *([rows.column("text")] if again else []),
                        pa.array(hits.counts, pa.int64()),
                        pa.array(spans, spans_type),
                        pa.array(items, pa.list_(pa.string())),
                        pa.array(longest, longest_type),
                    ],
                    names=["id", *(["text"] if again else []), "n_words", "spans", "items", "longest"],
                )

    return run


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    percent: int = 5,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """One row per document: its id, n_words, n_hit, longest_match, longest, spans, items, contaminated.

    ``benchmark`` has item_id and text. Words are runs of ASCII letters and digits and characters
    beyond ASCII, A-Z lower-cased. ``spans`` are the stretches of words (start, end)
    covered by benchmark windows, ``n_hit`` the words in them, ``items`` the ids of the items
    found, each once, sorted as text. ``longest`` is the longest passage shared with a single item
    (length, start, item; null without one), ``longest_match`` its length or 0. A document is contaminated if at least ``percent`` of its
    words are hit. Null and empty texts have no words and match nothing; null item ids count as
    an empty id; repeated rows are judged each; an empty table gives no rows, an empty benchmark
    no matches. Other columns are ignored.
    """
    frame = documents.select(
        F.col(id_column).alias("id"),
        or_empty(F.col(text_column)).alias("text"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.expr(f"cast(null as {LONGEST})").alias("longest"),
    )
    kind = frame.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string"), or_empty(F.col("text")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // benchmark_bytes + 1
    for number in range(passes):
        again = number < passes - 1
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        tests = documents.sparkSession.sparkContext.broadcast(test_windows(part, window))
        frame = frame.mapInArrow(_find(tests, again), f"id {kind}, {'text string, ' * again}{MATCHES}")
        if again:
            frame = settle(frame)
    return frame.select(
        F.col("id").alias(id_column),
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_hit"),
        F.coalesce("longest.length", F.lit(0)).alias("longest_match"),
        "longest",
        "spans",
        "items",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))
