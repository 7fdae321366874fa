"""Vectorised word hashing over Arrow text batches.

The bytes of a whole batch are hashed at once with NumPy: each word gets a
64-bit polynomial hash, computed from running sums, so no Python code runs per
word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from depthbook.session import ship_by_value

ship_by_value(__name__)

#: Bytes hashed in one go; bounds the working memory, not the text length.
SPAN = 1 << 17
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
        return x ^ (x >> U(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, U), np.full(max(n - 1, 0), U(base))]).cumprod(dtype=U)[:n]


BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = mix(np.arange(1, 257, dtype=U))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

#: Bytes that end a word: space and the ASCII control white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII byte that is not a letter; bytes of other alphabets stay in words.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n+1 offsets of the texts. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unspaced(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the characters from U+0800 on, whose scripts mostly put no spaces between words.

    Vietnamese letters and accented Greek ones (U+1E00 to U+1FFF) are left out.
    """
    starts = np.flatnonzero(part >= 0xE0)
    starts = starts[(part[starts] != 0xE1) | (part[starts + 1] < 0xB8)]
    return starts, starts + 3 + (part[starts] >= 0xF0)


def stem_ends(part: np.ndarray, first: np.ndarray, last: np.ndarray, single: np.ndarray, border: np.ndarray, stem: int) -> np.ndarray:
    """Where the hashed piece of each word ends.

    Words end after ``stem`` characters. Those that start at ``single`` are one
    character of a script without spaces; they take in the next ones of their
    run, up to two characters in all, or four below U+2000, where alphabets lie.
    No piece crosses a ``border``.
    """
    begins = (part & 0xC0) != 0x80
    at, number = np.append(np.flatnonzero(begins), len(part)), np.cumsum(begins)
    ends = np.minimum(last, at[np.minimum(number[first] - 1 + stem, len(at) - 1)])
    if len(single):
        words = np.searchsorted(first, single)
        alone = np.ones(len(words), bool)  # no neighbour of the same run follows
        alone[:-1] = (last[words[:-1]] != single[1:]) | border[single[1:]]
        run_ends = np.flatnonzero(alone)
        run_end = run_ends[np.searchsorted(run_ends, np.arange(len(words)))]
        reach = np.arange(len(words)) + np.where(part[single] < 0xE2, 3, 1)
        ends[words] = last[words[np.minimum(reach, run_end)]]
    return ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray = WHITE_SPACE, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the n+1 offsets of each text's words.

    ``stem`` hashes only so many characters of each word, and short overlapping
    pieces of the whole run where a script puts no spaces between words.
    """
    powered, inverse = powers(BASE, 0), powers(BASE_INVERSE, 0)
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(at + SPAN, len(data))
        while stop < len(data) and not ends[data[stop - 1]]:  # end behind a separator
            more = np.flatnonzero(ends[data[stop : stop + SPAN]])
            stop = stop + int(more[0]) + 1 if len(more) else min(stop + SPAN, len(data))
        part = data[at:stop]
        inner = ~ends[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[[0, -1]] = True
        texts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        cut[texts] = True
        if stem:
            border, (single, after) = cut.copy(), unspaced(part)
            cut[single] = cut[after] = True
        first = np.flatnonzero(inner & (cut[:-1] | np.concatenate([[True], ~inner[:-1]])))
        last = np.flatnonzero(inner & (cut[1:] | np.concatenate([~inner[1:], [True]]))) + 1
        if stem:
            last = stem_ends(part, first, last, single, border, stem)
        if len(part) > len(powered):
            powered, inverse = powers(BASE, len(part)), powers(BASE_INVERSE, len(part))
        with np.errstate(over="ignore"):
            sums = np.zeros(len(part) + 1, U)
            np.cumsum(LOWER_CODES[part] * powered[: len(part)], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(U)))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, U), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets).astype(np.int64)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed shingles of ``size`` words, ascending.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    weights = powers(0xC2B2AE3D27D4EB4F, size)
    with np.errstate(over="ignore"):
        full = sum((words[i : len(words) - size + 1 + i] * weights[i] for i in range(size)), np.zeros(max(len(words) - size + 1, 0), U)) if len(words) >= size else np.zeros(0, U)
        full = mix(full)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= size:
                yield np.unique(full[a : b - size + 1])
            elif b > a:
                yield mix(np.atleast_1d((words[a:b] * weights[: b - a]).sum(dtype=U) + U(b - a)))
            else:
                yield np.zeros(0, U)


def slices(texts: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    """A batch in parts of at most ``rows`` texts, to bound the working memory."""
    for at in range(0, len(texts), rows):
        yield texts.slice(at, rows)
