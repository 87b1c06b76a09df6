"""Language identification by the nearest of several centroids for each language.

A text is the vector of its hashed letter n-grams (two and three bytes, words apart), weighted by
TF-IDF and normalised. Each language has a few centroids, found by spherical k-means, since one
mean would blur its kinds of text. The language of the centroid with the highest cosine wins; a text
too far from all of them is rejected. How far is too far is learned for each centroid and number of
n-grams, from the training texts and pieces of them, as cosines grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty, unused_name
from basketlake.llm.words import Block, blocks

BINS = 4096
CENTROIDS = 4
SAMPLE_ROWS = 600
MIN_COSINE = 0.06
#: A text is too far below this share of the cosine that few training texts of half its length miss.
MARGIN, MISSED = 0.75, 0.005
#: Characters of the pieces that stand for short texts.
PIECES = [1 << k for k in range(2, 12)]
UNKNOWN = "und"
_ROWS = 512
#: Bytes of ASCII that are not letters all count as one space.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[: ord("a")] = 0x20
_LETTERS[ord("z") + 1 : 0x80] = 0x20


def ngram_counts(block: Block) -> np.ndarray:
    """Counts of hashed n-grams, a row for each text; n-grams that touch two texts are left out."""
    letters = _LETTERS[block.data]
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    counts = np.zeros((len(block.offsets) - 1) * BINS, dtype=np.int64)
    for n in (2, 3):
        last = len(letters) - n + 1
        if last <= 0:
            continue
        code = sum(letters[i : last + i] << np.uint32(8 * i) for i in range(n)) + np.uint32(n << 24)
        spaces = sum((letters[i : last + i] == 0x20).astype(np.uint8) for i in range(n))
        whole = (text[:last] == text[n - 1 :]) & (spaces < 2)  # words on their own, with their edges
        bins = (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount(text[:last][whole] * BINS + bins, minlength=len(counts))
    return counts.reshape(-1, BINS)


class Model(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: Least cosine for each centroid and :func:`length_class`.
    least: np.ndarray


def length_class(counts: np.ndarray) -> np.ndarray:
    """Number of binary digits of how many different n-grams each text has."""
    return np.frexp((counts > 0).sum(axis=1))[1]


def least_cosines(nearest: np.ndarray, cosines: np.ndarray, lengths: np.ndarray, centroids: int) -> np.ndarray:
    """What known texts of the class below reach with their nearest centroid; longer texts need no less than shorter ones."""
    least = np.zeros((centroids, BINS.bit_length() + 1), dtype=np.float32)
    for centroid in range(centroids):
        bar = np.inf
        seen = np.unique(lengths[nearest == centroid])
        for length in seen[::-1]:
            found = cosines[(nearest == centroid) & (lengths == length)]
            bar = min(bar, MARGIN * np.quantile(found, MISSED, method="lower"))
            longer = least[centroid, length + 1 :]
            longer[longer == 0] = bar
    return least


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from points chosen far apart; at most ``k`` unit centroids."""
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.array([points[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def train(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS,
) -> Model:
    """Learn from a sample of about ``sample_rows`` texts of each language, chosen by a hash of the id.

    Rows without a language or a letter are ignored. The sample's n-gram counts are collected, with
    a few pieces of each text.
    """
    labelled = documents.select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(id_column).alias("draw")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for language, rows in sizes.items():
        chance = F.when(F.col("lang") == language, min(1.0, sample_rows / rows)).otherwise(chance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), rows=_ROWS):
                counts = ngram_counts(block).astype(np.uint32)
                rows = batch.slice(block.first, len(counts))
                texts = zip(rows.column("text").to_pylist(), rows.column("draw").to_pylist(), strict=True)
                pieces = [[t[(i := d % (len(t) - n)) : i + n] for n in PIECES if n < len(t)] for t, d in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in ("lang", "draw")),
                        pa.array([row.tobytes() for row in counts], pa.binary()),
                        pa.array(pieces, pa.list_(pa.string())),
                    ],
                    names=["lang", "draw", "counts", "pieces"],
                )

    drawn = labelled.where((F.col("draw").cast("double") / 2.0**64 + 0.5) <= chance)
    sample = drawn.mapInArrow(run, "lang string, draw long, counts binary, pieces array<string>").toArrow()
    order = pc.sort_indices(sample.select(["lang", "draw"]), [("lang", "ascending"), ("draw", "ascending")])
    pieces = [p for row in sample["pieces"].to_pylist() for p in row if any(map(str.isalpha, p))]
    sample = sample.select(["lang", "counts"]).take(order)
    if not len(sample):
        return Model(np.ones(BINS, dtype=np.float32), np.zeros((0, BINS), dtype=np.float32), [], np.zeros((0, 0), dtype=np.float32))
    counts = np.frombuffer(b"".join(x.as_buffer() for x in sample["counts"]), dtype=np.uint32).reshape(-1, BINS)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    points, names = vectors(counts, idf), np.array(sample["lang"].to_pylist())
    centroids, languages = [], []
    for language in sorted(sizes):
        if (names == language).any():
            centroids.append(cluster(points[names == language], CENTROIDS))
            languages += [language] * len(centroids[-1])
    centres = np.vstack(centroids).astype(np.float32)
    cosines, lengths = [points @ centres.T], [length_class(counts)]
    for block in blocks(pa.array(pieces, pa.string()), rows=_ROWS):
        cut = ngram_counts(block)
        cosines.append(vectors(cut, idf) @ centres.T)
        lengths.append(length_class(cut))
    reached = np.vstack(cosines)
    least = least_cosines(reached.argmax(axis=1), reached.max(axis=1), np.concatenate(lengths), len(centres))
    return Model(idf, centres, languages, least)


def identify(
    documents: DataFrame,
    model: Model,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """The documents with three columns more: lang_pred, score, rejected; all others stay.

    ``lang_pred`` is the language of the nearest centroid and ``score`` the cosine with it. Texts
    that are null or have no letter get ``und`` and 0. They are ``rejected``, as are texts below
    ``min_cosine`` or below what the model asks of texts of their length. Columns that already have one of the new names are replaced. Rows are judged
    each; an empty table gives no rows; a model without languages rejects everything.
    """
    table = documents.sparkSession.sparkContext.broadcast(model)

    def run(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = table.value
        for texts in series:
            names, scores, far = [], [], []
            for block in blocks(texts, rows=_ROWS):
                counts = ngram_counts(block)
                cosines = vectors(counts, known.idf) @ known.centroids.T
                if len(known.languages):
                    nearest = cosines.argmax(axis=1)
                    names += [known.languages[i] for i in nearest]
                    scores.append(cosines.max(axis=1))
                    far += (scores[-1] < known.least[nearest, length_class(counts)]).tolist()
                else:
                    names += [None] * len(cosines)
                    scores.append(np.zeros(len(cosines)))
                    far += [True] * len(cosines)
            found = np.clip(np.concatenate([np.zeros(0), *scores]).astype(np.float64), 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(found), pa.array(far, pa.bool_())], names=["lang", "score", "far"])

    nearest = F.arrow_udf(run, "lang string, score double, far boolean")
    text = F.col(text_column)
    spoken = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = unused_name(documents, "nearest")
    return (
        documents.withColumn(found, nearest(or_empty(text)))
        .withColumn("lang_pred", F.when(spoken, F.coalesce(F.col(found)["lang"], F.lit(UNKNOWN))).otherwise(UNKNOWN))
        .withColumn("score", F.when(spoken, F.col(found)["score"]).otherwise(0.0))
        .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_cosine) | F.col(found)["far"])
        .drop(found)
    )
