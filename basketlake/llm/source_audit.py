"""How the sources of a corpus differ in their words, language by language.

Terms are counted under 64-bit digests, so only numbers are shuffled for the long tail of rare terms.
Each task adds up its counts first. The text of a term is looked up for the few that stay: the smallest
and the largest text under a digest tell whether two terms share it, and such digests are counted again
by text. The output takes the texts of its own terms only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty, settle, sized_broadcast
from basketlake.llm.words import Block, Words, blocks, byte_class, cut, hashes, words

#: ASCII letters and every character beyond ASCII belong to a term.
LETTERS = byte_class([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
#: Counts that a task holds before it passes them on, and cells of one block of terms by sources.
HELD_COUNTS = 1_000_000
CELLS = 1 << 20
_FACTOR = np.int64(0x1E3779B97F4A7C15)
#: Digests sent to the workers to pick out their texts; with more, every term's text is shuffled once a task.
SENT_DIGESTS = 4_000_000


class Counts(NamedTuple):
    """How often a term occurs in a group of documents, and in how many of them."""

    group: np.ndarray
    digest: np.ndarray
    count: np.ndarray
    docs: np.ndarray


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit keys; sorting upper bits and places as one number is much the fastest."""
    keys = keys.view(np.uint64)
    bits = np.uint64(len(keys).bit_length())
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    ordered = keys[order]
    return np.argsort(keys, kind="stable") if (ordered[1:] < ordered[:-1]).any() else order


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the one before it, and for the first."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def _add_up(parts: list[Counts]) -> Counts:
    """The parts as one; should two groups' keys clash, some counts stay in several rows."""
    group, digest, count, docs = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = _order(digest + group * _FACTOR)
    group, digest = group[order], digest[order]
    first = np.flatnonzero(_changes(group, digest))
    if not len(first):
        return Counts(group, digest, count, docs)
    return Counts(group[first], digest[first], np.add.reduceat(count[order], first), np.add.reduceat(docs[order], first))


def _digests(block: Block, bits: int) -> tuple[Words, np.ndarray]:
    found = words(block, LETTERS)
    return found, (hashes(block, found) >> np.uint64(64 - bits)).view(np.int64)


def _is_in(digest: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the sorted ``wanted`` digests hold each digest."""
    at = np.minimum(np.searchsorted(wanted, digest), len(wanted) - 1)
    return wanted[at] == digest if len(wanted) else np.zeros(len(digest), dtype=bool)


def _count_part(block: Block, groups: np.ndarray, bits: int) -> Counts:
    found, digest = _digests(block, bits)
    # Taken group by group, the words of a digest have their groups and their texts in runs.
    by_group = np.argsort(groups[: len(found.counts)], kind="stable")
    size = found.counts[by_group]
    skipped = np.cumsum(found.counts)[by_group] - np.cumsum(size)
    digest, text = digest[np.arange(len(digest)) + np.repeat(skipped, size)], np.repeat(by_group, size)
    order = _order(digest)
    digest, text = digest[order], text[order]
    group = groups[text]
    first = np.flatnonzero(_changes(digest, group))
    docs = np.add.reduceat(_changes(digest, text).astype(np.int64), first) if len(first) else first
    return Counts(group[first], digest[first], np.diff(np.append(first, len(digest))), docs)


def _count_block(block: Block, groups: np.ndarray, bits: int) -> Counts:
    """Counts of one block; ``groups`` has the group of each of its texts."""
    parts = [_count_part(part, groups, bits) for part in cut(block)]
    if len(parts) == 1:
        return parts[0]
    total = _add_up(parts)
    return total._replace(docs=np.ones_like(total.docs))


def term_counts(texts: DataFrame, by: list[str], wanted: np.ndarray | None = None, bits: int = 64) -> DataFrame:
    """Rows of the ``by`` columns, digest, count, docs, added up within each task only.

    ``wanted`` are the sorted digests to count, None all of them.
    """
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, ...], int] = {}
        held: list[Counts] = []

        def added_up() -> Iterator[pa.RecordBatch]:
            total = _add_up(held)
            names = [pa.array(x, pa.string()) for x in zip(*numbers, strict=True)]
            for first in range(0, len(total.group), 100_000):
                group, *columns = (x[first : first + 100_000] for x in total)
                yield pa.RecordBatch.from_arrays(
                    [*(x.take(pa.array(group)) for x in names), *map(pa.array, columns)], names=[*by, "digest", "count", "docs"]
                )

        for batch in batches:
            keys = zip(*(batch.column(name).to_pylist() for name in by), strict=True)
            groups = np.array([numbers.setdefault(key, len(numbers)) for key in keys], dtype=np.int64)
            for block in blocks(batch.column("text")):
                found = _count_block(block, groups[block.first :], bits)
                if sent.value is not None:
                    some = _is_in(found.digest, sent.value)
                    found = Counts(*(x[some] for x in found))
                held.append(found)
            if sum(len(part.group) for part in held) > HELD_COUNTS:
                yield from added_up()
                held.clear()
        if held:
            yield from added_up()

    return texts.select(*by, "text").mapInArrow(run, ", ".join(f"{c} string" for c in by) + ", digest long, count long, docs long")


def _differs(data: np.ndarray, one: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the bytes at ``one`` and ``other`` differ, for pairs of spans of the same size."""
    if not len(size):
        return np.zeros(0, dtype=bool)
    first = np.cumsum(size) - size
    within = np.arange(size.sum()) - np.repeat(first, size)
    return np.logical_or.reduceat(data[np.repeat(one, size) + within] != data[np.repeat(other, size) + within], first)


def spellings(texts: DataFrame, wanted: np.ndarray | None, bits: int = 64) -> DataFrame:
    """Rows of digest and term that hold every different term under the ``wanted`` digests (None: all)."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (part for whole in blocks(batch.column("text")) for part in cut(whole)):
                (starts, ends, _), digest = _digests(block, bits)
                order = _order(digest)
                starts, ends, digest = starts[order], ends[order], digest[order]
                new = _changes(digest)
                if sent.value is not None:
                    some = np.repeat(_is_in(digest[new], sent.value), np.diff(np.append(np.flatnonzero(new), len(new))))
                    starts, ends, digest, new = starts[some], ends[some], digest[some], new[some]
                # The first word of a digest stands for all that are equal to it.
                size, model = ends - starts, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                other = size != size[model]
                alike = np.flatnonzero(~other & ~new)
                other[alike] = _differs(block.data, starts[alike], starts[model[alike]], size[alike])
                chosen = np.flatnonzero(new | other)
                data = block.data.tobytes()
                terms = [data[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[chosen]), pa.array(terms, pa.binary()).cast(pa.string())], names=["digest", "term"]
                )

    return texts.mapInArrow(run, "digest long, term string")


def _spelled_counts(texts: DataFrame, clashing: DataFrame, bits: int) -> DataFrame:
    """Rows of lang, source, digest, term, count, docs of single documents, for ``clashing`` digests."""
    sent = texts.sparkSession.sparkContext.broadcast(np.sort(clashing.toArrow()["digest"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found: Counter = Counter()
                for part in cut(block):
                    (starts, ends, counts), digest = _digests(part, bits)
                    row = np.repeat(np.arange(len(counts)), counts) + block.first
                    for n in np.flatnonzero(_is_in(digest, sent.value)).tolist():
                        found[int(row[n]), int(digest[n]), part.data[starts[n] : ends[n]].tobytes().decode()] += 1
                rows, digests, terms = zip(*found) if found else ((), (), ())
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("lang").take(at),
                        batch.column("source").take(at),
                        pa.array(digests, pa.int64()),
                        pa.array(terms, pa.string()),
                        pa.array(found.values(), pa.int64()),
                        pa.array([1] * len(found), pa.int64()),
                    ],
                    names=["lang", "source", "digest", "term", "count", "docs"],
                )

    return texts.mapInArrow(run, "lang string, source string, digest long, term string, count long, docs long")


def _common(counts: DataFrame, keys: list[str], min_documents: int) -> DataFrame:
    """Terms that enough documents of the language have, with the language's ``total`` count."""
    summed = counts.groupBy(*keys).agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"))
    return settle(summed.where(F.col("docs") >= min_documents).drop("docs"))


def _by_source(counts: DataFrame, common: DataFrame, keys: list[str]) -> DataFrame:
    return settle(counts.join(sized_broadcast(common), keys).groupBy(*keys, "source", "total").agg(F.sum("count").alias("count")))


def frequent_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Frequent terms as lang, source, digest, term, count, total, and the texts as digest, text.

    The first pass over the texts finds the frequent terms of each language, the second counts these by
    source. ``term`` is null where the digest stands for one text alone. Only digests that more than one
    text shares are counted by text; they are a handful, unless ``bits`` makes digests short.
    """
    keys = ["digest", "lang"]
    # Tasks have added up their counts, so they are dealt out at once and not combined once more before.
    common = _common(term_counts(texts, ["lang"], bits=bits).repartition(*keys), keys, min_documents)
    digests = settle(common.select("digest").distinct())
    wanted = np.sort(digests.toArrow()["digest"].to_numpy()) if digests.count() <= SENT_DIGESTS else None
    kept = _by_source(term_counts(texts, ["lang", "source"], wanted, bits), common, keys)
    kept = kept.withColumn("term", F.lit(None).cast("string"))
    spelled = spellings(texts, wanted, bits).groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last"))
    spelled = settle(spelled.join(digests, "digest"))
    clashing = spelled.where("text != last").select("digest")
    if not clashing.isEmpty():
        keys, again = [*keys, "term"], settle(_spelled_counts(texts, clashing, bits))
        again = _by_source(again, _common(again, keys, min_documents), keys)
        kept = kept.join(F.broadcast(clashing), "digest", "left_anti").unionByName(again)
    return kept, spelled.drop("last")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + 5) / (total + 5 * terms)), in two steps that stay within 64 bits."""
    below = F.nullif(total.cast("long") + SMOOTHING * terms.cast("long"), F.lit(0))
    above = (count.cast("long") + SMOOTHING) * 100_000
    rest = above % below
    return 1 + F.call_function("div", above, below) * 10_000 + F.call_function("div", rest * 10_000, below)


def _distances(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Summed distances of all pairs of sources over one block of terms.

    Rows without a digest give each source's share of a term that it lacks.
    """
    plain = table.filter(table["digest"].is_null())
    names, lacking = plain["source"].combine_chunks(), plain["share"].to_numpy()
    seen = table.filter(table["digest"].is_valid())
    source = pa.compute.index_in(seen["source"], value_set=names).to_numpy()
    text = seen["term"].fill_null("").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    _, term = np.unique(seen["digest"].to_numpy(), return_inverse=True)
    _, term = np.unique(term * (text.max(initial=0) + 1) + text, return_inverse=True)
    shares = np.tile(lacking, (term.max(initial=-1) + 1, 1))
    shares[term, source] = seen["share"].to_numpy()
    sums = [np.abs(shares - shares[:, [n]]).sum(axis=0) for n in range(len(names))]
    one, other = np.divmod(np.arange(len(names) ** 2), len(names))
    return pa.table(
        {"lang": pa.repeat(key[0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": np.concatenate(sums)}
    )


def divergence(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
    bits: int = 64,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """For each source of a language, its distance to the others and the terms it uses most beyond the language.

    Terms are runs of letters, A-Z lower-cased, in at least ``min_documents`` documents of the language.
    A term's share is smoothed and counted in billionths (:func:`share`). Rows of ``part`` ``pair`` have the
    other source as ``item`` and the summed difference of all shares as ``value``. Rows of ``part`` ``term``
    have a term and how far its share exceeds the language's, for the ``top`` terms. Both are ranked by value,
    then item. Null text, language and source count as empty; a repeated row counts each time. A source
    without terms has its pairs and no term rows. An empty table gives no rows.
    """
    texts = documents.select(
        *(or_empty(F.col(c)).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text")))
    )
    kept, spelled = frequent_terms(texts, min_documents, bits)
    groups = texts.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left"
    )
    terms = kept.select("lang", "digest", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    of_lang = Window.partitionBy("lang")
    groups = settle(
        groups.join(terms, "lang", "left")
        .fillna(0, ["n", "terms"])
        .withColumns({"lang_n": F.sum("n").over(of_lang), "sources": F.count("*").over(of_lang)})
        .withColumn("blocks", F.ceil(F.greatest(F.lit(1), F.col("terms") * F.col("sources") / CELLS)).cast("long"))
    )
    shares = kept.join(sized_broadcast(groups), ["lang", "source"]).withColumns(
        {"share": share(F.col("count"), F.col("n"), F.col("terms")), "usual": share(F.col("total"), F.col("lang_n"), F.col("terms"))}
    )

    lacking = groups.select(
        "lang",
        "source",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.coalesce(share(F.lit(0), F.col("n"), F.col("terms")), F.lit(0)).alias("share"),
    )
    cells = shares.select("lang", "source", F.pmod("digest", "blocks").alias("block"), "digest", "term", "share")
    pairs = (
        cells.unionByName(lacking, allowMissingColumns=True)
        .groupBy("lang", "block")
        .applyInArrow(_distances, "lang string, source string, item string, value long")
        .where("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (
        shares.withColumn("value", F.col("share") - F.col("usual"))
        .where("value > 0")
        .withColumn("place", F.rank().over(by_value))
        .where(F.col("place") <= top)
        .join(spelled, "digest")
        .select("lang", "source", F.coalesce("term", "text").alias("item"), "value", F.lit("term").alias("part"))
    )
    ranked = pairs.unionByName(leading).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    )
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
