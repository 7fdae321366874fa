"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Every shingle of a text is hashed once. The leading bits of the hash choose one
of 256 bins, and each bin keeps its smallest hash. An empty bin copies a full
one, found by trying the bins in an order of its own, so that equal gaps are
filled alike. Only the last four bits of each bin are stored, as one
hexadecimal digit; the share of digits that agree by chance is taken off again
when two fingerprints are compared.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
#: Bins tried one by one before the rest is searched at once.
TRIES = 6
DIGITS = "0123456789abcdef"


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def constant(numbers: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>")


def orders(seed: int = 5) -> list[list[int]]:
    """For each bin, all bins in random order."""
    draw = random.Random(seed)
    return [draw.sample(range(BINS), BINS) for _ in range(BINS)]


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of all word shingles; of the whole word sequence if it is shorter."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.when(F.size(w) < size, F.array(F.xxhash64(w, F.size(w)))).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, size)))))


def fingerprint(text: Column, size: int = 5) -> Column:
    """Fingerprint of a text: 256 hexadecimal digits.

    Equal texts have equal fingerprints. Words are lower-cased and separated by
    ASCII white space. Null, empty and blank texts all have the fingerprint of
    no words, which is like no other.
    """
    of_bin = lambda h: F.shiftright(h, 56) + BINS // 2
    probes = orders()

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(h, i - 1), 56)))

    def spread(firsts: Column) -> Column:
        gap = lambda x, i: (F.coalesce(of_bin(F.get(firsts, i + 1)), F.lit(BINS)) - of_bin(x) - 1).cast("int")
        digit = lambda x: x.bitwiseAND(F.lit(15)).cast("int")
        nothing = F.lit(None).cast("int")
        return F.concat(F.array_repeat(nothing, of_bin(firsts[0]).cast("int")), F.flatten(F.transform(firsts, lambda x, i: F.concat(F.array(digit(x)), F.array_repeat(nothing, gap(x, i))))))

    def filled(bins: Column) -> Column:
        tried = [constant([order[t] for order in probes]) for t in range(TRIES)]
        every = F.split(F.lit(";".join(",".join(map(str, order)) for order in probes)), ";")
        rest = lambda b: F.get(bins, F.filter(F.split(F.get(every, b), ",").cast("array<int>"), lambda p: F.get(bins, p).isNotNull())[0])
        return F.transform(bins, lambda v, b: F.coalesce(v, *(F.get(bins, F.get(t, b)) for t in tried), rest(b)))

    digits = F.split(F.lit(",".join(DIGITS)), ",")
    return bind(F.sort_array(shingle_hashes(text, size)), lambda h: bind(smallest(h), lambda firsts: bind(spread(firsts), lambda bins: F.array_join(
        F.transform(filled(bins), lambda v: F.get(digits, v)), ""))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, 0 to 1."""
    agree = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / len(DIGITS)
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))
