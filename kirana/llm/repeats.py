"""Exact removal of long passages that repeat, from sorted suffixes.

A suffix array over all bytes would hold every position of the corpus.  Here,
as in induced sorting, only a sample of the suffixes is sorted and the others
follow from it:

1. In every window of neighbouring positions the one with the smallest hash is
   sampled.  Equal passages are therefore sampled at equal places, about once in
   32 bytes.
2. Spark's external sort brings the sampled suffixes together by the bytes that
   follow them, and by the whole block of text that their neighbours cover.  Where
   two blocks are equal, all suffixes in the later one are settled at once.
3. Blocks that share only part of their text, at the edges of a copied passage,
   go down a level: they are cut into smaller cells, which are sorted in the same
   way, and at last into single suffixes.

Every task first settles what repeats within its own batch, so a passage that a
third of all documents share reaches the sort once per batch, and the sorted
rows are read as a stream with one row of state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import written
from kirana.llm.text import SEGMENT, byte_values, flat, mix, powers, runs

#: ``place`` packs the first start, the distance to the sampled position and the number of further starts.
_SUFFIX = "key long, block long, doc long, place long"
_FOUND = "doc long, lo int, hi int, sample int, repeated boolean"
#: Starts per cell at the second and third level.
_CELLS = (8, 1)


def _prefix_sums(data: np.ndarray) -> list[np.ndarray]:
    """Two running hashes, from which that of any range follows."""
    values = byte_values(lower=False)
    out = []
    for table in (values, mix(values)):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(len(data)), out=sums[1:])
        out.append(sums)
    return out


def _range_hash(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    return mix((sums[hi] - sums[lo]) * powers(len(sums), inverse=True)[lo])


def _reach(length: int) -> int:
    """Positions per sampling window: a power of two that leaves a third of a passage after the sample."""
    return min(256, 1 << ((2 * length // 3).bit_length() - 1))


def sampled_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of the texts in a flat buffer: key, block hash, text number, first and last start, sampled position.

    A block is a run of passages (of ``length`` bytes) with the same sampled
    position; its key hashes the bytes after that position which all of them hold.
    """
    reach, parts = _reach(length), []
    for start in range(0, len(data), SEGMENT):
        stop = min(len(data), start + SEGMENT)
        part = data[start : stop + reach + length]
        padded = np.append(part, np.zeros(reach + 8, np.uint8))
        grams = np.ndarray(len(part) + reach, "<u8", padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams &= np.uint64(0xFFFFFFFF00000000)
        grams |= np.arange(len(grams), dtype=np.uint64)
        step = 1
        while step < reach:
            grams = np.minimum(grams[:-step], grams[step:])
            step *= 2
        at = (grams[: stop - start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        text = np.searchsorted(offsets, at + start, "right") - 1
        keep = text < len(offsets) - 1
        first, last, at, text = first[keep], last[keep], at[keep], text[keep]
        lo = np.maximum(first, offsets[text] - start)
        hi = np.minimum(last, offsets[text + 1] - 1 - length - start)
        keep = lo <= hi
        lo, hi, at, text = lo[keep], hi[keep], at[keep], text[keep]
        one, two = _prefix_sums(part)
        parts.append((_range_hash(one, at, at + length - reach + 1), _range_hash(two, lo, hi + length), text, *(x + start - offsets[text] for x in (lo, hi, at))))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else tuple(np.zeros(0, np.int64) for _ in range(6))


def _suffixes(docs: np.ndarray, key: np.ndarray, block: np.ndarray, lo: np.ndarray, hi: np.ndarray, sample: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort.

    What repeats an earlier row of the batch is settled here: such rows have a
    negative place, neighbouring ones are joined, and ``block`` is the last start.
    """
    order = np.lexsort((lo, docs))
    order = order[np.argsort((key + block * np.uint64(3))[order], kind="stable")]
    docs, key, block, lo, hi, sample = (x[order] for x in (docs, key, block, lo, hi, sample))
    same = np.zeros(len(key), bool)
    same[1:] = (key[1:] == key[:-1]) & (block[1:] == block[:-1])
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
    settled = (docs != docs[head]) | (lo != lo[head])
    keep = ~same
    place = (lo << 16) | ((sample - lo) << 8) | (hi - lo)
    done, start, stop = docs[settled], lo[settled], hi[settled]
    order = np.lexsort((start, done))
    done, start, stop = done[order], start[order], stop[order]
    opens = np.ones(len(done), bool)
    opens[1:] = (done[1:] != done[:-1]) | (start[1:] != stop[:-1] + 1)
    closes = np.append(opens[1:], np.ones(min(1, len(done)), bool))
    columns = [
        np.append(key[keep], mix(done[opens].view(np.uint64))).view(np.int64),
        np.append(block[keep].view(np.int64), stop[closes]),
        np.append(docs[keep], done[opens]),
        np.append(place[keep], -1 - start[opens]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "block", "doc", "place"])


def _sampled(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for lo, hi in runs(batch.column(1)):
                key, block, text, *places = sampled_blocks(*flat(batch.column(1)[lo:hi]), length)
                found.append((ids[lo:hi][text], key, block, *places))
            if found:
                yield _suffixes(*(np.concatenate(x) for x in zip(*found)))

    return run


def _split(length: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Undecided blocks in cells of at most ``width`` starts, counted from the sampled position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for i, ranges in enumerate(batch.column(2)):
                data, _ = flat(batch.column(1)[i : i + 1])
                lo, hi, at = (ranges.values.field(j).to_numpy().astype(np.int64) for j in range(3))
                near, far = (at - hi) // width, (at - lo) // width
                block = np.repeat(np.arange(len(lo)), far - near + 1)
                cell = np.arange(len(block)) - np.repeat(np.cumsum(far - near + 1) - far - 1, far - near + 1)
                last = at[block] - cell * width
                first = last - width + 1
                lows, highs = np.maximum(first, lo[block]), np.minimum(last, hi[block])
                for start in range(0, len(data), SEGMENT):
                    here = (lows >= start) & (lows < start + SEGMENT)
                    if here.any():
                        one, two = _prefix_sums(data[start : start + SEGMENT + 3 * length])
                        a, b, f, t = (x[here] - start for x in (lows, highs, first, last))
                        found.append((np.full(len(a), ids[i]), _range_hash(one, t, f + length), _range_hash(two, a, b + length), a + start, b + start, at[block][here]))
            if found:
                yield _suffixes(*(np.concatenate(x) for x in zip(*found)))

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted suffixes; give those that repeat an earlier one, and the undecided.

    Undecided are the first of each block if another block has the same key.
    The state between batches is the first row of the last block, and whether
    its key has had more blocks.
    """
    carried, crowded = None, False
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        settled = columns[3] < 0
        if settled.any():
            _, stop, doc, place = (c[settled] for c in columns)
            yield _found(doc, -1 - place, stop, -1 - place, True)
            columns = [c[~settled] for c in columns]
        if not len(columns[0]):
            continue
        if carried is not None:
            columns = [np.append(old, c) for old, c in zip(carried, columns)]
        key, block, doc, place = columns
        lo = place >> 16
        hi, sample = lo + (place & 255), lo + (place >> 8 & 255)
        opens = np.append(True, (key[1:] != key[:-1]) | (block[1:] != block[:-1]))
        head = np.maximum.accumulate(np.where(opens, np.arange(len(key)), 0))
        repeated = (doc != doc[head]) | (lo != lo[head])
        heads = np.flatnonzero(opens)
        group = np.cumsum(np.append(0, key[heads][1:] != key[heads][:-1]))
        sizes = np.bincount(group)
        sizes[0] += crowded
        undecided = heads[sizes[group] > 1]
        if crowded:
            undecided = undecided[undecided > 0]
        for chosen, again in ((repeated, True), (undecided, False)):
            yield _found(*(x[chosen] for x in (doc, lo, hi, sample)), again)
        carried, crowded = [c[heads[-1:]] for c in columns], bool(sizes[-1] > 1)


def _found(doc: np.ndarray, lo: np.ndarray, hi: np.ndarray, sample: np.ndarray, repeated: bool) -> pa.RecordBatch:
    columns = [pa.array(doc), *(pa.array(x.astype(np.int32)) for x in (lo, hi, sample)), pa.array(np.full(len(doc), repeated))]
    return pa.RecordBatch.from_arrays(columns, ["doc", "lo", "hi", "sample", "repeated"])


def _sorted_pairs(suffixes: DataFrame) -> DataFrame:
    return suffixes.repartition("key").sortWithinPartitions("key", "block", "doc", "place").mapInArrow(_compare, _FOUND)


def _cut(length: int, characters: bool) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Take the given passages out of each text."""

    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for i in range(len(texts)):
            data = flat(texts[i : i + 1])[0][:-1]
            spans = []
            if ranges[i].is_valid:
                lows, highs = (ranges[i].values.field(j).to_numpy() for j in (0, 1))
                order = np.argsort(lows, kind="stable")
                lows, ends = lows[order], np.maximum.accumulate(highs[order].astype(np.int64) + length)
                opens = np.append(True, lows[1:] > ends[:-1])
                closes = np.append(np.flatnonzero(opens)[1:] - 1, len(lows) - 1)
                spans = list(zip(lows[opens].tolist(), ends[closes].tolist()))
            edges = [0, *(x for span in spans for x in span), len(data)]
            pieces = [data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])]
            kept = "".join(p.decode(errors="ignore") for p in pieces) if characters else b"".join(pieces)
            out.append({"kept": kept, "n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(out, pa.struct([("kept", pa.string() if characters else pa.binary()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return run


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, characters: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Take out every byte of a passage of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller key, or before in the same one.
    All passages are judged on the input.  Returns ``key``, the ``carried`` columns and
    ``result``: the bytes kept, the length before, and the spans taken out (end exclusive).  With
    ``characters`` the rest is a string, without characters that were cut in half.

    Null texts are empty.  Keys are integers; rows with the same key must have
    the same text and are treated alike; rows without a key neither lose text
    nor cause others to.
    """
    others = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carried)]
    all_docs = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), *others)
    docs = all_docs.select("doc", "text")
    keyed = docs.where(F.col("doc").isNotNull())
    levels = [written(_sorted_pairs(keyed.mapInArrow(_sampled(length), _SUFFIX)))]
    for width in _CELLS:
        undecided = levels[-1].where(~F.col("repeated")).groupBy("doc").agg(F.collect_list(F.struct("lo", "hi", "sample")).alias("ranges"))
        rows = keyed.join(undecided, "doc").select("doc", "text", "ranges")
        levels.append(_sorted_pairs(rows.mapInArrow(_split(length, width), _SUFFIX)))
    repeated = reduce(DataFrame.unionByName, levels).where("repeated").groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))
    none = F.lit(None).cast("array<struct<lo:int,hi:int>>").alias("ranges")
    rows = all_docs.where(F.col("doc").isNotNull()).join(repeated, "doc", "left")
    rows = rows.unionByName(all_docs.where(F.col("doc").isNull()).select("*", none))
    kind = f"kept {'string' if characters else 'binary'}, n_bytes long, spans array<struct<start:long,end:long>>"
    back = [F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried)]
    # Nondeterministic, so that a filter on the result doesn't cut every text once more, in a second Python worker beside the first.
    cut = F.arrow_udf(_cut(length, characters), kind).asNondeterministic()
    return rows.select(F.col("doc").alias(key), *back, cut("text", "ranges").alias("result"))
