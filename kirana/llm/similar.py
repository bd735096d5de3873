"""Documents whose sets of word n-grams overlap: an exact Jaccard join by size.

Pairs are found through keys that similar sets must share:

* *light* sets are so small that similar ones differ by one element at most on
  either side.  They enumerate their subsets without one element.
* *heavy* sets are cut into more slices than the number of elements by which
  similar sets can differ, so at least one slice is the same in both.  Inverted
  lists of slices are scanned for it.

The boundary is where leaving out one element no longer suffices: from there on
the number of subsets grows with the square of the size, that of slices in
proportion.  A short list yields its pairs, a long one a star and never all pairs.
Pairs that can't be similar by a small sketch go.  The rest gives groups of candidates,
in which the sets themselves are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.components import components
from kirana.llm.storage import written
from kirana.llm.text import SPACES, flat, mix, runs, shingle_hashes, word_hashes
from kirana.operators.lookup import sized_join

#: Sets, and elements of sets, that are compared at a time.
BLOCK_SETS, BLOCK_ELEMENTS = 1024, 1 << 20
#: All pairs are made in lists of so many documents at most; longer lists give a star.
SHORT = 32
#: Words of 64 bits in which the parities of a set are kept.
PARITY = 64
#: To as many these words are folded for a first look.
FOLDED = 16
_PARITIES = [f"p{i}" for i in range(PARITY)]
#: Bytes of text whose keys are held at a time.
TOGETHER = 1 << 22
#: Documents in which frequent keys are counted.
SAMPLE = 30_000
_STEP = 2**0.5


@dataclass(frozen=True)
class Rule:
    """Similar are sets of ``words``-grams with ``100 * intersection >= percent * union``."""

    words: int = 5
    percent: int = 80

    def overlap(self, n: int, m: int) -> int:
        """The least intersection of similar sets of these sizes."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def partners(self, n: int) -> range:
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    @cache
    def drops(self, n: int) -> int:
        """Elements that a set of ``n`` may have beyond a similar one."""
        return max(n - self.overlap(n, m) for m in self.partners(n))

    @cache
    def light(self) -> int:
        """The largest size up to which similar sets lack one element at most."""
        n = 1
        while self.drops(n + 1) <= 1:
            n += 1
        return n

    @cache
    def classes(self, n: int) -> tuple[tuple[int, int, int], ...]:
        """For each size class in which a set of ``n`` may meet a similar one: class, slices that must be filled, slices."""
        own = int(np.log(n) / np.log(_STEP))
        while _start(own + 1) <= n:
            own += 1
        while _start(own) > n:
            own -= 1
        out, k = [], own
        while k == own or 100 * n >= self.percent * _start(k):
            differ = 2 * (_start(k + 1) - 1) * (100 - self.percent) // (100 + self.percent)
            out.append((k, differ + 1, int(1.25 * (differ + 1)) + 2))
            k += 1
        return tuple(out)


def _start(k: int) -> int:
    """The smallest size in class ``k``."""
    return int(np.ceil(_STEP**k))


@cache
def _edges(slices: int) -> np.ndarray:
    return np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)


def sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for lo, hi in runs(texts):
        data, offsets = flat(texts[lo:hi])
        starts, hashes = word_hashes(data, SPACES)
        shingles, bounds = shingle_hashes(hashes, np.searchsorted(starts, offsets), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            x = np.sort(shingles[a:b])
            yield x[np.append(True, x[1:] != x[:-1])] if len(x) else x


@dataclass(frozen=True)
class Frequent:
    """Keys that many sampled sets have, in order, and how many."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, made: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(made), np.int64)
        at = np.minimum(np.searchsorted(self.keys, made), len(self.keys) - 1)
        return np.where(self.keys[at] == made, self.counts[at], 0)


def keys(x: np.ndarray, rule: Rule, frequent: Frequent | None = None) -> np.ndarray:
    """What a set has in common with every similar one, at least once.

    Similar sets share more slices than one.  So each set leaves out as many as it can
    spare, the most frequent first: in any order that all sets follow, the last
    slice that two similar sets share stays in both.
    """
    n, out = len(x), []
    scrambled = mix(x + np.uint64(1))
    if n <= rule.light():
        whole = scrambled.sum(dtype=np.uint64)
        out.append(mix(whole[None]))
        if rule.drops(n):
            out.append(mix(whole - scrambled))
    if n > rule.light() or 100 * n >= rule.percent * (rule.light() + 1):
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(scrambled, dtype=np.uint64))
        for k, differ, slices in rule.classes(n):
            at = np.concatenate([[0], np.searchsorted(x, _edges(slices)), [n]])
            number = np.arange(slices, dtype=np.uint64) + np.uint64(k << 32)
            made = mix((sums[at[1:]] - sums[at[:-1]]) ^ mix(number))
            filled = made[at[1:] > at[:-1]]
            if len(filled) < differ:
                # Sets with too few filled slices may agree in empty ones alone.
                out.append(made)
            elif frequent is None:
                out.append(filled)
            else:
                out.append(filled[np.lexsort((filled, frequent.of(filled)))[:differ]])
    return np.unique(np.concatenate(out))


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and hashes of each set, and for each of many bins whether it holds an odd number of elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3 + PARITY), np.int64)
            for row, x in zip(rows, sets(batch.column(1), words)):
                row[0] = len(x)
                row[1:3] = [mix(x ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64) for salt in (0, 0x5555)]
                odd = np.bincount((x & np.uint64(64 * PARITY - 1)).astype(np.int64), minlength=64 * PARITY) & 1
                row[3:] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], ["doc", "n", "one", "two", *_PARITIES])

    return run


def _counted(keyed: DataFrame, rule: Rule, documents: int) -> Frequent:
    """Find frequent keys in a bounded sample.  They set an order only; no link depends on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [keys(x, rule) for x in sets(batch.column(1), rule.words) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *made]).view(np.int64))], ["key"])

    share = min(1.0, SAMPLE / max(1, documents))
    chosen = keyed.where(F.pmod(F.xxhash64(F.lit(11), "doc"), F.lit(1 << 30)) < int(share * (1 << 30)))
    table = chosen.mapInArrow(run, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    found, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(found)
    return Frequent(found[order], counts[order])


def _keyed(rule: Rule, frequent: Frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of key, document and size of its set.

    They are made for about ``TOGETHER`` bytes of text at a time.  Of a key that many of these
    documents have, only the first goes on, marked as crowded by a negative size; the others are
    linked to it here, in rows of size 0 with that first document as key.  Of equal sets in a
    batch only one has keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In the order of documents, so that the first of equal sets is the one with keys.
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            seen: set[tuple[int, int]] = set()
            for lo, hi in runs(batch.column(1), TOGETHER):
                yield from _keys_of(batch.slice(lo, hi - lo), seen)

    def _keys_of(batch: pa.RecordBatch, seen: set[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        docs, made, sizes = [], [], []
        for doc, x in zip(batch.column(0).to_numpy(), sets(batch.column(1), rule.words)):
            if len(x) and (same := (len(x), int(mix(x).sum(dtype=np.uint64)))) not in seen:
                seen.add(same)
                made.append(keys(x, rule, frequent))
                docs.append(doc)
                sizes.append(len(x))
        if not docs:
            return
        counts = [len(k) for k in made]
        key, doc, size = np.concatenate(made), np.repeat(docs, counts), np.repeat(sizes, counts)
        order = np.argsort(key, kind="stable")
        key, doc, size = key[order].view(np.int64), doc[order], size[order]
        first = np.append(True, key[1:] != key[:-1])
        number = np.cumsum(first) - 1
        head, crowded = doc[first][number], np.bincount(number)[number] > SHORT
        near = np.unique(np.stack([doc, head])[:, crowded & ~first], axis=1)
        goes = first | ~crowded
        size = np.where(crowded, -size, size)[goes]
        columns = [np.append(key[goes], near[1]), np.append(doc[goes], near[0]), np.append(size, np.zeros(near.shape[1], np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc", "size"])

    return run


def _lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by key.

    Short lists give all pairs whose sizes allow a link, to be checked; long and
    crowded ones a sure star.  The state between batches is the end of the last
    list and its first document.
    """
    carried = [np.zeros(0, np.int64)] * 5
    for batch in batches:
        key, doc, size = (c.to_numpy() for c in batch.columns)
        known = size == 0
        sure, open_pairs = [np.stack([doc[known], key[known]])], []
        key, doc, size = (x[~known] for x in (key, doc, size))
        if len(key):
            # Most keys have one document; only the last of them may go on in the next batch.
            last = carried[0][-1:] if len(carried[0]) else key[:1] + 1
            shared = np.append(last, key[:-1]) == key
            shared[:-1] |= key[1:] == key[:-1]
            shared[-1] = True
            key, doc, size = (x[shared] for x in (key, doc, size))
        old = len(carried[0])
        key, doc, size = (np.append(c, x) for c, x in zip((carried[0], carried[1], carried[4]), (key, doc, size)))
        first = np.append(True, key[1:] != key[:-1])[: len(key)]
        start = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0)) if len(key) else first.astype(np.int64)
        place, head = np.arange(len(key)) - start, doc[start]
        if old:
            same = (start == 0) & (key == key[0])
            place[same] += carried[2][0]
            head[same] = carried[3][0]
        crowded, size = size < 0, np.abs(size)
        # A crowded document comes first in its list, so it makes the list long from the start.
        place[crowded] += SHORT
        place = np.where(crowded[start] & ~crowded, place + SHORT, place)
        new = np.arange(len(key)) >= old
        long = new & (place >= SHORT)
        sure.append(np.stack([doc, head])[:, long])
        for lag in range(1, SHORT):
            at = np.flatnonzero(new[lag:] & (key[lag:] == key[:-lag])) + lag
            grown = at[place[at] == SHORT]
            sure.append(np.stack([doc[grown - lag], head[grown]]))
            less, more = np.minimum(size[at], size[at - lag]), np.maximum(size[at], size[at - lag])
            at = at[(place[at] < SHORT) & (100 * less >= percent * more)]
            open_pairs.append(np.stack([doc[at], doc[at - lag]]))
        if len(key):
            tail = np.arange(max(start[-1], len(key) - SHORT), len(key))
            carried = [key[tail], doc[tail], place[tail], head[tail], size[tail]]
        for pairs, checked in ((sure, True), (open_pairs, False)):
            a, b = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1) if pairs else (doc[:0], doc[:0])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), checked))], ["a", "b", "sure"])


def _near(pairs: DataFrame, described: DataFrame, percent: int, words: int) -> DataFrame:
    """Pairs whose parities, folded to ``words`` words, differ in no more bins than similar sets differ in elements."""
    folded = [reduce(Column.bitwiseXOR, map(F.col, _PARITIES[i::words])) for i in range(words)]
    a, b = (described.select(*(c.alias(f"{side}_{i}") for i, c in enumerate([*folded, F.col("n"), F.col("doc")]))) for side in "ab")
    both = pairs.join(a, F.col("a") == F.col(f"a_{words + 1}")).join(b, F.col("b") == F.col(f"b_{words + 1}"))
    apart = sum((F.bit_count(F.col(f"a_{i}").bitwiseXOR(F.col(f"b_{i}"))) for i in range(words)), F.lit(0))
    sizes = F.col(f"a_{words}") + F.col(f"b_{words}")
    return both.where(apart * (100 + percent) <= sizes * (100 - percent)).select("a", "b")


def _possible(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that can't be similar by their parities: most by the folded ones, the rest by all."""
    pairs = written(pairs.distinct())
    known = described.dropDuplicates(["doc"])
    near = written(_near(pairs.where("not sure").select("a", "b"), known, percent, FOLDED))
    return _near(near, known, percent, PARITY).union(pairs.where("sure").select("a", "b"))


def _elements(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(1)):
                rows = pa.array([x.view(np.int64) for x in sets(batch.column(1)[lo:hi], words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], rows, *(c[lo:hi] for c in batch.columns[2:])], ["doc", "elements", "component", "blocks"])

    return run


def _links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compare all sets of a block and give a star for each group that links connect."""

    def run(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        order = np.argsort(docs)
        docs, lists = docs[order], table["elements"].combine_chunks().take(pa.array(order))
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(docs)), sizes)
        _, element, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times > 1
        column, owner = (np.cumsum(shared) - 1)[element[shared[element]]], owner[shared[element]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(docs), len(docs)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            present = np.zeros((len(docs), 4096), np.float32)
            present[owner[a:b], column[a:b] - start] = 1
            common += present @ present.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        label = np.arange(len(docs))
        while True:
            less = np.where(linked, label, len(docs)).min(axis=1)
            less = less[less]
            if (less == label).all():
                break
            label = less
        moved = label != np.arange(len(docs))
        return pa.table({"a": docs[moved], "b": docs[label[moved]]})

    return run


def similar_documents(documents: DataFrame, rule: Rule, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that links of similar sets connect.

    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id`` (the
    smallest key that links reach, its own included).  Words are separated by ASCII
    white space; A-Z count as a-z.  A text of fewer words than an n-gram is one
    n-gram; a null or blank text has none and links with nothing.  Keys are
    integers; a repeated key is one document, described by each of its rows;
    rows without a key have a null component.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    described = written(docs.mapInArrow(_describe(rule.words), "doc long, n long, one long, two long, " + ", ".join(f"{p} long" for p in _PARITIES)))
    same = ["n", "one", "two"]
    first = described.where("n > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("first"))
    keyed = docs.where("doc is not null")
    rows = keyed.mapInArrow(_keyed(rule, _counted(keyed, rule, described.count())), "key long, doc long, size long").repartition("key").sortWithinPartitions("key", "size", "doc")
    candidates = components(_possible(rows.mapInArrow(partial(_lists, percent=rule.percent), "a long, b long, sure boolean"), described, rule.percent))
    members = written(candidates.join(first, F.col("node") == F.col("first")).select(F.col("node").alias("doc"), "component", "n"))
    blocks = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_ELEMENTS)).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size")
    chosen = written(members.join(blocks, "component").select(F.col("doc").alias("chosen"), "component", "blocks").distinct())
    # Most texts have no candidate, so they aren't shuffled while the chosen keys can go to every task.
    elements = sized_join(keyed, chosen, "doc", "chosen", "inner").select("doc", "text", "component", "blocks").mapInArrow(_elements(rule.words), "doc long, elements array<long>, component long, blocks int")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    spread = elements.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("doc", "elements", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    linked = components(spread.groupBy("component", "i", "j").applyInArrow(_links(rule.percent), "a long, b long"))
    found = described.join(first, same, "left").join(linked, F.col("first") == F.col("node"), "left")
    return found.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id"))
