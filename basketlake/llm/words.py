"""Words of Arrow text columns as numpy arrays: spans and 64-bit hashes, without a Python loop.

The functions work on the UTF-8 bytes of whole texts. A null text counts as empty. Bytes are
handled in blocks of a few megabytes, so memory does not depend on the size of an Arrow batch;
a text longer than a block is a block of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_SPACE = re.compile(r"[ \t-\r]")
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Table that is true for every byte outside the (first, last) ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


#: Everything but ASCII white space belongs to a word.
NOT_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII letters and digits and every character beyond ASCII belong to a word.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class Block(NamedTuple):
    """Consecutive texts from number ``first`` on: text i's bytes are data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def parts(text: str, size: int = BLOCK_BYTES) -> Iterator[str]:
    """A text in parts of about ``size`` characters that end at ASCII white space, so no word is cut."""
    first = 0
    while first < len(text):
        space = _SPACE.search(text, first + size)
        end = space.end() if space else len(text)
        yield text[first:end]
        first = end


def cut(block: Block, size: int = 4 * BLOCK_BYTES) -> Iterator[Block]:
    """The block itself, or if it is one text over ``size`` bytes, parts of it that end at ASCII white space."""
    if len(block.data) <= size or len(block.offsets) > 2:
        yield block
        return
    first = 0
    while first < len(block.data):
        end, space = first + size, []
        while end < len(block.data) and not len(space):
            window = block.data[end : end + 65536]
            space = np.flatnonzero(~NOT_SPACE[window])
            end += int(space[0]) + 1 if len(space) else len(window)
        data = block.data[first:end]
        yield Block(block.first, data, np.array([0, len(data)]))
        first = end


class Words(NamedTuple):
    """Words in order: byte spans, and for text i the words counts[:i].sum() and on."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def blocks(
    texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES, rows: int = 1 << 20, lower: bool = True
) -> Iterator[Block]:
    """The texts in blocks of about ``size`` bytes and at most ``rows`` texts, A-Z lower-cased if asked."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + rows)
        part = offsets[first : last + 1]
        block = data[part[0] : part[-1]]
        yield Block(first, _LOWER[block] if lower else block, part - part[0])
        first = last


def words(block: Block, member: np.ndarray) -> Words:
    """Maximal runs of bytes that are ``member``; no word crosses from one text to the next."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = member[block.data]
    cut = np.zeros(len(block.data) + 1, dtype=bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    counts = np.diff(np.searchsorted(starts, block.offsets))
    return Words(starts, ends, counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the factor and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            cls.up, cls.down = (
                np.multiply.accumulate(np.append(np.uint64(1), np.full(length - 1, x)))
                for x in (_FACTOR, np.uint64(pow(int(_FACTOR), -1, 1 << 64)))
            )
        return cls.up, cls.down


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span of the values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values + np.uint64(1)) * _Powers.of(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each span: the polynomial over its values."""
    return mix((sums[starts + lengths] - sums[starts]) * _Powers.of(len(sums))[1][starts])


def hashes(block: Block, found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(running_sums(block.data), found.starts, found.ends - found.starts)
