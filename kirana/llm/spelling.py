"""Spelling variants: words of a corpus that are one edit away from a much more frequent word.

Words one edit apart agree in their first or in their last letters, so each block of the
sorted vocabulary (and of the vocabulary sorted from the end) is searched on its own.  Words
next to each other share a prefix, and so the first rows of their edit matrices.  Each row is
a band of three cells, made once for all words that share the prefix; where it says that the
prefix is more than one edit away from a word, all words that share it are skipped for that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import written
from kirana.llm.text import SPACES, flat, runs, word_hashes

#: Letters that words in a block share at their start or end.
SHARED = 3
#: Words of a block that are searched at a time.
BLOCK = 50_000
#: Words looked for at a time, and comparisons so few that they are made one by one.
TOGETHER, FEW = 2_000, 16
_FAR = 9


def _words(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur, for some megabytes of text at a time."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    for batch in batches:
        for lo, hi in runs(batch.column(0), 1 << 22):
            data, _ = flat(batch.column(0)[lo:hi])
            # In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one more.
            lead = data == 0xC3
            inside = letter[data] | lead
            inside[1:] |= lead[:-1]
            clean = np.where(inside, lower[data], 0x20).astype(np.uint8)
            starts, hashes = word_hashes(clean, SPACES)
            ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
            long = ends - starts >= letters
            _, first, times = np.unique(hashes[long], return_index=True, return_counts=True)
            raw, at = clean.tobytes(), np.flatnonzero(long)[first]
            found = pa.array([raw[a:b] for a, b in zip(starts[at], ends[at])], pa.binary())
            yield pa.RecordBatch.from_arrays([found.cast(pa.string()), pa.array(times, pa.int64())], ["word", "n"])


def vocabulary(documents: DataFrame, letters: int = 7, least: int = 2, text: str = "text") -> DataFrame:
    """Columns ``word`` and ``n``, its occurrences, over the whole texts.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF with at least ``letters``
    code points, A-Z counting as a-z.  Words with fewer than ``least`` occurrences are left out.
    Null and empty texts have no words.
    """
    found = documents.select(text).mapInArrow(partial(_words, letters=letters), "word string, n long")
    counted = found.where(F.char_length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


class _Letters:
    """Words as one array of code points, with a zero before each word and two behind it."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(f"\0{w}\0\0" for w in words).encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum(self.lengths + 3) - self.lengths - 2


class _Sorted(_Letters):
    """Sorted words.  Those with the same first letters are a range of them."""

    def __init__(self, words: list[str]):
        super().__init__(words)
        self.shared = np.array([0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))])[: len(words)]
        self.ranges: list[tuple[np.ndarray, np.ndarray]] = []

    def at(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the ranges that share ``depth + 1`` letters start, and where they stop."""
        while len(self.ranges) <= depth:
            new = np.flatnonzero(self.shared <= len(self.ranges))
            long = self.lengths[new] > len(self.ranges)
            self.ranges.append((new[long], np.append(new[1:], len(self.lengths))[long]))
        return self.ranges[depth]


def _differ_once(a: str, b: str) -> bool:
    """Whether exactly one edit turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def one_edit_apart(sought: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs one inserted, deleted or replaced code point apart.  ``words`` must be sorted and distinct."""
    found, known = [np.zeros((2, 0), np.int64)], _Sorted(words)
    for lo in range(0, len(sought), TOGETHER):
        for a, b in _scan(sought[lo : lo + TOGETHER], words, known):
            found.append(np.stack([np.asarray(a, np.int64) + lo, b]))
    return tuple(np.concatenate(found, axis=1))


def _scan(sought: list[str], words: list[str], known: _Sorted) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the words looked for with prefixes one letter longer at a time.

    ``start`` and ``stop`` are the words that share a prefix.  ``less``, ``same`` and ``more`` are the edits from it to
    as many letters of a word looked for less one, as many, and one more.
    """
    letters = _Letters(sought)
    query = np.arange(len(sought))
    start, stop = np.zeros(len(query), np.int64), np.full(len(query), len(words))
    less, same, more = (np.full(len(query), x, np.int8) for x in (_FAR, 0, 1))
    depth = 0
    while (stop - start).sum() > FEW:
        first, last = known.at(depth)
        a, b = np.searchsorted(first, start), np.searchsorted(first, stop)
        times = b - a
        old = np.repeat(np.arange(len(query)), times)
        at = np.arange(len(old)) + np.repeat(a - np.cumsum(times) + times, times)
        query, start, stop = query[old], first[at], last[at]
        letter, mine = known.codes[known.starts[start] + depth], letters.starts[query] + depth
        less = np.minimum(less[old] + (letters.codes[mine - 1] != letter), same[old] + 1)
        same = np.minimum(np.minimum(same[old] + (letters.codes[mine] != letter), more[old] + 1), less + 1)
        more = np.minimum(more[old] + (letters.codes[mine + 1] != letter), same + 1)
        depth += 1
        longer = letters.lengths[query] - depth
        edits = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], _FAR)
        done = (known.lengths[start] == depth) & (edits == 1)
        yield query[done], start[done]
        near = (np.minimum(np.minimum(less, same), more) <= 1) & (longer >= 0)
        query, start, stop, less, same, more = (x[near] for x in (query, start, stop, less, same, more))
    # A word that ends with the prefix has been compared already.
    left = [(q, w) for q, a, b in zip(query.tolist(), start.tolist(), stop.tolist()) for w in range(a, b)
            if len(words[w]) > depth and _differ_once(sought[q], words[w])]
    yield [q for q, _ in left], np.array([w for _, w in left], np.int64)


def _search(table: pa.Table) -> pa.Table:
    """For each word looked for in a block: how many near words it has here, and the most frequent one."""
    wanted, back = table["wanted"].to_numpy(), table["back"][0].as_py()
    every, counts = table["word"].to_pylist(), table["n"].to_numpy()
    sought = [w for w, q in zip(every, wanted) if q]
    words = sorted((w, n) for w, n, q in zip(every, counts, wanted) if not q)
    turned = sorted(range(len(words)), key=lambda i: words[i][0][::-1]) if back else range(len(words))
    a, b = one_edit_apart([w[::-1] for w in sought] if back else sought, [words[i][0][::-1] if back else words[i][0] for i in turned])
    b = np.array(turned, np.int64)[b]
    if back:
        # Pairs that agree in their first letters, too, are found there.
        start, other = (np.array([w[:SHARED] for w in x], object) for x in (sought, [w for w, _ in words]))
        apart = start[a] != other[b]
        a, b = a[apart], b[apart]
    n = np.array([n for _, n in words], np.int64)
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    word, first, near = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return pa.table({"word": pa.array([sought[i] for i in word], pa.string()), "near": pa.array(near, pa.int64()),
                     "form": pa.array([words[i][0] for i in best], pa.string()), "form_n": pa.array(n[best], pa.int64())})


def _blocks(words: DataFrame) -> DataFrame:
    """Each word, to look for and to be found, in the blocks of its first and of its last letters.

    A block of more than ``BLOCK`` words is cut into parts, each of which is searched for the words of
    each.  There are only as many blocks as there are runs of ``SHARED`` letters.
    """
    ends = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.left("word", F.lit(SHARED)).alias("block")),
                             F.struct(F.lit(True).alias("back"), F.right("word", F.lit(SHARED)).alias("block"))))
    rows = words.select("word", "n", ends.alias("end")).select("word", "n", "end.*")
    large = rows.groupBy("back", "block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(F.broadcast(large), ["back", "block"], "left").fillna({"parts": 1})
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    spread = rows.select("*", own.alias("own"), other.alias("other"))
    return spread.select("word", "n", "back", "block", "own", "other", F.explode(F.array(F.lit(True), F.lit(False))).alias("wanted")).select(
        "word", "n", "back", "block", "wanted",
        F.when(F.col("wanted"), F.col("own")).otherwise(F.col("other")).alias("i"),
        F.when(F.col("wanted"), F.col("other")).otherwise(F.col("own")).alias("j"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the way that is known."""
    known = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        known = written(known.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.select("word", "root")


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Group the words of :func:`vocabulary` around their usual spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  Near words differ by exactly one
    code point, inserted, deleted or replaced; ``n_near`` counts them.  ``form`` is the most
    frequent of them (of equals the first in code-point order) if it occurs at least ``times`` times as often, else null.
    ``root`` is the end of the chain of forms, the word itself if it has none.  Words are distinct and have at
    least ``2 * SHARED`` code points.
    """
    words = written(words)
    found = _blocks(words).groupBy("back", "block", "i", "j").applyInArrow(_search, "word string, near long, form string, form_n long")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))
    usual = F.col("best.form_n") >= times * F.col("n")
    known = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
