"""Byte-pair encoding of texts and back, with the merges done for many words at once.

Texts are cut at white space, and each worker remembers the ids of the words it has met. The new
words of a block of texts go through the merges together: their symbols lie in one flat array, each
round looks all neighbouring pairs up in the sorted pair keys by binary search, and merges in every
word the pair that comes first in the merge list. Words without a known pair leave the array.

The tokenizer file must describe a byte-level BPE that drops white space, marks the end of a word by
a suffix and lists merges in the order they were learned. Unicode normalisation and the split into
words and marks are left to the ``tokenizers`` library, so they follow the file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlake.llm.words import parts

REMEMBERED_WORDS = 400_000
BLOCK_CHARS = 2 << 20
_NO_PAIR = np.iinfo(np.int64).max


class Merges:
    """The merge list as sorted pair keys; ``rank`` is a pair's place in the list, ``made`` its new symbol."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], _NO_PAIR)
        self.rank = np.append(order, _NO_PAIR)
        self.made = pairs[:, 2]

    def _ranks(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The rank of each pair; a pair counts only where it is ``joined`` in one word."""
        key = np.where(joined, left << 32 | right, _NO_PAIR)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank[at], _NO_PAIR)

    def apply(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every word until no known pair is left; ``word`` numbers them, rising."""
        finished = [(symbols[:0], word[:0])]
        rank = self._ranks(symbols, np.roll(symbols, -1), np.append(word[1:] == word[:-1], False)[: len(word)])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            live = lowest != _NO_PAIR
            finished.append((symbols[~live], word[~live]))
            # In a run of overlapping equal pairs, as in "aaaa", every second one merges.
            merged, place = live & (rank == lowest), np.arange(len(rank))
            first = merged & ~np.append(False, merged[:-1])
            merged &= (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
            symbols[merged] = self.made[rank[merged]]
            live[1:] &= ~merged[:-1]
            symbols, word, rank, merged = symbols[live], word[live], rank[live], merged[live]
            # Only pairs with a new symbol have a new rank.
            changed = np.flatnonzero(merged | np.append(merged[1:], False)[: len(merged)])
            after = np.minimum(changed + 1, len(word) - 1)
            rank[changed] = self._ranks(symbols[changed], symbols[after], (word[changed] == word[after]) & (changed < after))
        symbols, word = (np.concatenate(x) for x in zip(*finished, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


class Coder:
    """Encodes and decodes texts by one tokenizer file, given as its content."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.merges = Merges(model["merges"], ids)
        letters = [c for c in ids if len(c) == 1]
        self.inner, self.last = np.zeros((2, max(map(ord, letters)) + 1), dtype=np.int64)
        for c in letters:
            self.inner[ord(c)], self.last[ord(c)] = ids[c], ids[c + suffix]
        added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = {token.encode(): np.uint32(number).tobytes() for token, number in added.items()}
        self.added_token = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.known = dict(self.added)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = np.full(max(names.values()) + 1, None, dtype=object)
        self.names[list(names.values())] = list(names)

    def _learn(self, words: list[bytes]) -> None:
        normalize = self.tokenizer.normalizer.normalize_str
        texts = normalize("\0".join(word.decode() for word in words)).split("\0")
        if len(texts) != len(words):  # a word holds the separator
            texts = [normalize(word.decode()) for word in words]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(texts))
        owner = np.searchsorted(starts, [span[0] for _, span in split], "right") - 1
        letters = np.frombuffer("".join(part for part, _ in split).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.array([len(part) for part, _ in split], dtype=np.int64)
        symbols = self.inner[letters]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[letters[ends]]
        symbols, part = self.merges.apply(symbols, np.repeat(np.arange(len(sizes)), sizes))
        data = symbols.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(owner[part], np.arange(len(words) + 1))).tolist()
        for word, first, end in zip(words, cuts, cuts[1:]):
            self.known[word] = data[first:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        # An added token stands for itself wherever it occurs, so it is a word of its own.
        words = [self.added_token.sub(r" \g<0> ", text).encode().split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.added)
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces; ids that are not in the vocabulary are left out."""
        numbers = np.frombuffer(ids, dtype="<u4")
        found = []
        for first in range(0, len(numbers), BLOCK_CHARS):
            part = numbers[first : first + BLOCK_CHARS]
            names = self.names[part[part < len(self.names)]]
            found.append(" ".join(filter(None, names)))
        return " ".join(filter(None, found))


@lru_cache(maxsize=1)
def coder(content: str) -> Coder:
    """The coder of this worker, kept from task to task."""
    return Coder(content)


def encode_all(known: Coder, texts: Iterable[str]) -> Iterator[bytes]:
    """The ids of each text; short texts are encoded together, long ones part by part."""
    waiting, size = [], 0
    for text in texts:
        if len(text) > BLOCK_CHARS:
            yield from known.encode(waiting)
            waiting, size = [], 0
            yield b"".join(known.encode([part])[0] for part in parts(text, BLOCK_CHARS))
            continue
        waiting.append(text)
        size += len(text)
        if size > BLOCK_CHARS:
            yield from known.encode(waiting)
            waiting, size = [], 0
    yield from known.encode(waiting)


def encode(documents: DataFrame, tokenizer_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """The documents with ``ids``: the token ids of the whole text as little-endian unsigned 32-bit numbers.

    A null or empty text has no ids. Repeated rows are encoded each; other columns stay, and one that is
    already named ``ids`` is replaced. An empty table gives no rows. Texts over two million characters are
    encoded part by part, so memory beyond the text and its ids is bounded, unless a single word is as long.
    """
    content = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encode_all(coder(content.value), (text.as_py() or "" for text in texts)), pa.binary())

    return documents.withColumn(ids_column, F.arrow_udf(run, "binary")(F.col(text_column)))


def decode(encoded: DataFrame, tokenizer_file: str, ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """The rows with ``decoded``: the tokens of ``ids``, added ones too, joined by single spaces.

    This is what a tokenizer file without a decoder gives. Null or no ids give an empty text, and ids that
    the vocabulary lacks are left out. A column that is already named ``decoded`` is replaced.
    """
    content = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array([coder(content.value).decode(ids.as_py() or b"") for ids in rows], pa.string())

    return encoded.withColumn(decoded_column, F.arrow_udf(run, "string")(F.col(ids_column)))
