"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of equal length. Each passage is encoded from its character make-up
and its word repetition; gated attention weighs the passages, and the weighted sum is scored. Labels
exist for documents only, and training learns from them which passages matter, so one stretch of
junk in a long document can decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty
from basketlake.llm.words import NOT_SPACE, Block, blocks, hashes, words

PASSAGE_WORDS = 50
SAMPLE_ROWS = 6000
_ROWS = 2048
#: Byte classes: digits, A-Z, a-z, beyond ASCII, control characters, then each ASCII punctuation mark.
_CLASS = np.full(256, 4, dtype=np.int64)
for _first, _last, _number in (("0", "9", 0), ("A", "Z", 1), ("a", "z", 2), ("\x80", "\xff", 3)):
    _CLASS[ord(_first) : ord(_last) + 1] = _number
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = 5 + np.arange(len(_MARKS))
_CLASSES = 5 + len(_MARKS)
FEATURES = _CLASSES + 4


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the number of passages of each text (one at least)."""
    found = words(block, NOT_SPACE)
    number = np.maximum(1, -(-found.counts // PASSAGE_WORDS))
    first_word, first_passage = (np.append(0, np.cumsum(x)[:-1]) for x in (found.counts, number))
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    passage = first_passage[text] + (np.arange(len(text)) - first_word[text]) // PASSAGE_WORDS
    total, lengths = int(number.sum()), found.ends - found.starts
    size = np.maximum(1, np.bincount(passage, minlength=total))
    chars = np.bincount(passage, lengths, minlength=total)
    of_byte = np.repeat(passage, lengths)
    within = np.arange(len(of_byte)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kinds = _CLASS[block.data[np.repeat(found.starts, lengths) + within]]
    shares = np.bincount(of_byte * _CLASSES + kinds, minlength=total * _CLASSES).reshape(total, _CLASSES)
    keys = hashes(block, found)
    repeated = np.append(False, (keys[1:] == keys[:-1]) & (passage[1:] == passage[:-1]))[: len(keys)]
    order = np.lexsort((keys, passage))
    distinct = np.append(True, (keys[order][1:] != keys[order][:-1]) | (passage[order][1:] != passage[order][:-1]))
    features = np.column_stack(
        [
            np.sqrt(shares / np.maximum(1, chars)[:, None]),
            np.bincount(passage[repeated], minlength=total) / size,
            np.bincount(passage[order][distinct[: len(keys)]], minlength=total) / size,
            np.log1p(chars / size),
            np.log1p(np.bincount(passage, minlength=total)),
        ]
    )
    return features.astype(np.float32), number


class Model(NamedTuple):
    """Feature scaling, the encoder, the two gates, and the weights of attention and score."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(model: Model, features: np.ndarray, number: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.append(0, np.cumsum(number)[:-1])
    code = np.tanh(features @ model.encode + model.encode_bias)
    attend, gate = np.tanh(code @ model.attend), _logistic(code @ model.gate)
    weight = (attend * gate) @ model.attention
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), number))
    weight /= np.repeat(np.add.reduceat(weight, starts), number)
    pooled = np.add.reduceat(weight[:, None] * code, starts)
    return {
        "starts": starts, "code": code, "attend": attend, "gate": gate, "weight": weight, "pooled": pooled,
        "chance": _logistic(pooled @ model.score + model.score_bias[0]),
    }


def scores(model: Model, features: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each document."""
    return _forward(model, (features - model.mean) / model.scale, number)["chance"]


def _gradients(model: Model, features: np.ndarray, number: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss, in the order of the model's weights from ``encode`` on."""
    f = _forward(model, features, number)
    error = (f["chance"] - labels) / len(labels)
    pooled = np.repeat(error, number)[:, None] * model.score
    gain = f["weight"] * (pooled * f["code"]).sum(axis=1)
    logit = gain - f["weight"] * np.repeat(np.add.reduceat(gain, f["starts"]), number)
    attend = logit[:, None] * model.attention * f["gate"] * (1 - f["attend"] ** 2)
    gate = logit[:, None] * model.attention * f["attend"] * f["gate"] * (1 - f["gate"])
    code = f["weight"][:, None] * pooled + attend @ model.attend.T + gate @ model.gate.T
    code *= 1 - f["code"] ** 2
    return [
        features.T @ code, code.sum(axis=0), f["code"].T @ attend, f["code"].T @ gate,
        (f["attend"] * f["gate"]).T @ logit, f["pooled"].T @ error, error.sum(keepdims=True),
    ]


def fit(
    features: np.ndarray, number: np.ndarray, labels: np.ndarray, width: int = 24, epochs: int = 25, batch: int = 128, rate: float = 0.01
) -> Model:
    """Adam on batches of whole documents; the same data give the same model."""
    draw = np.random.default_rng(0)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.05
    shapes = [(features.shape[1], width), (width,), (width, width // 2), (width, width // 2), (width // 2,), (width,), (1,)]
    weights = [draw.normal(0, 1 / np.sqrt(shape[0]), shape) * (len(shape) > 1 or shape[0] > 1) for shape in shapes]
    features, starts = (features - mean) / scale, np.append(0, np.cumsum(number))
    first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        for low in draw.permutation(np.arange(0, len(labels), batch)).tolist():
            part, step = slice(low, low + batch), step + 1
            rows = slice(starts[low], starts[min(low + batch, len(labels))])
            gradients = _gradients(Model(mean, scale, *weights), features[rows], number[part], labels[part])
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, *weights)


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS
) -> Model:
    """Learn from about ``sample_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has the id and ``quality``, 0 or 1. Only passage features of the sample are collected.
    """
    known = labels.where("quality is not null").select(F.col(id_column).alias("id"), F.col("quality").cast("double").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.xxhash64("id").cast("double") / 2.0**64 + 0.5 <= share)
    sample = documents.select(F.col(id_column).alias("id"), or_empty(F.col(text_column)).alias("text")).join(F.broadcast(drawn), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), rows=_ROWS, lower=False):
                features, number = passages(block)
                parts = np.split(features, np.cumsum(number)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("draw").slice(block.first, len(number)),
                        batch.column("label").slice(block.first, len(number)),
                        pa.array([x.tobytes() for x in parts], pa.binary()),
                    ],
                    names=["draw", "label", "features"],
                )

    table = (
        sample.select(F.xxhash64("id").alias("draw"), "label", "text")
        .mapInArrow(run, "draw long, label double, features binary")
        .toArrow()
        .sort_by("draw")
    )
    bags = [np.frombuffer(x.as_buffer(), dtype=np.float32).reshape(-1, FEATURES) for x in table["features"]]
    if not bags:
        bags, table = [np.zeros((1, FEATURES), dtype=np.float32)], pa.table({"label": [0.5]})
    return fit(np.vstack(bags).astype(np.float64), np.array([len(b) for b in bags]), table["label"].to_numpy())


def assess(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents with ``score`` (0 to 1, higher: better text); all other columns stay.

    Null and empty texts are scored as one empty passage. A column that is already named ``score``
    is replaced; repeated rows are scored each; an empty table gives no rows. A model that had no
    labels gives one score to all.
    """
    table = documents.sparkSession.sparkContext.broadcast(model)

    def run(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in series:
            found = [scores(table.value, *passages(b)) for b in blocks(texts, rows=_ROWS, lower=False)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    score = F.arrow_udf(run, "double")
    return documents.withColumn("score", score(or_empty(F.col(text_column))))
