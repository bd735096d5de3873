"""Repair of conversations whose turns were lost, emptied, repeated, cut short or mixed up.

A sound conversation is empty or has user and assistant by turns, an optional system
turn first, and an answer last.  Turns can be kept, given another role, deleted, and
empty ones inserted; :data:`PRICES` says what each costs.  The cheapest repair is a
lightest derivation: an item says how far from the end the repair has come and what must
follow from there, each edit deduces an item from another one, and an agenda takes items
by weight until the item of the whole conversation is final.

Only one letter a turn is held for a conversation, never its texts.  Those are sorted and
joined by Spark, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit, by its initial.  A turn cut short adds ``CUT_SHORT`` unless it is deleted.
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_SHORT = 3
SPACES = " \t\n\x0b\f\r"

#: What has been said last: nothing, by the system, by the user, by the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: After each of these, who must speak next, and what is then the last said.
NEXT = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]

#: Codes of a turn for the agenda: role initial, in upper case if it was cut short, or GONE.
GONE = "-"


def numbered(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns with their ``place`` in the conversation and their first ``fault``.

    The order is by ``turn``, nulls first, then role and text.  Faults: ``blank`` (white space
    only), ``duplicate`` (role and text occurred earlier), ``truncated`` (doesn't end in one of
    ``.!?``), or null.  A null role or text counts as one space.  ``jump`` marks a turn
    number that differs from the one before, ``clash`` a speaker who may not follow that one.
    Turns without a conversation id are left out; other columns are dropped.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        key, F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    inside = Window.partitionBy(key).orderBy(*order)
    before = F.lag("turn").over(inside)
    speakers = F.concat(F.lag(F.left("role", F.lit(1))).over(inside), F.left("role", F.lit(1)))
    placed = rows.select(
        "*", F.row_number().over(inside).alias("place"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before)).alias("jump"),
        F.coalesce(~speakers.isin("su", "ua", "au"), F.lit(False)).alias("clash"))
    copy = F.row_number().over(Window.partitionBy(key, "role", "text").orderBy("place"))
    return placed.withColumn("fault", _fault(F.col("text"), copy))


def _fault(text: Column, copy: Column) -> Column:
    said = F.rtrim(text, F.lit(SPACES))
    return (F.when(said == "", "blank").when(copy > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def lightest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns given by their codes.

    Of equally cheap repairs the one whose edits come first in the alphabet is taken.
    Items are derived from the end backwards.  The edits that lead to an item start with
    different letters, so that letter alone settles a tie, and no derivation is stored.
    """
    n = len(turns)
    edits, costs = bytearray(4 * (n + 1)), {}
    agenda = [(0, 0, " ", NOTHING), (0, 0, " ", ASSISTANT)]
    heapify(agenda)
    while agenda:
        cost, done, edit, said = heappop(agenda)
        item = 4 * done + said
        if edits[item]:
            continue
        edits[item] = ord(edit)
        if done == n and said == NOTHING:
            return cost, _read(turns, edits)
        for earlier in range(4):
            if NEXT[earlier][1] == said:
                heappush(agenda, (cost + PRICES["I"], done, "I", earlier))
        if done < n:
            turn = turns[n - done - 1]
            heappush(agenda, (cost + PRICES["D"], done + 1, "D", said))
            if turn != GONE:
                more = CUT_SHORT if turn.isupper() else 0
                for earlier in range(4):
                    if _after(earlier, turn) == said:
                        heappush(agenda, (cost + more + PRICES["K"], done + 1, "K", earlier))
                    if NEXT[earlier][1] == said:
                        heappush(agenda, (cost + more + PRICES["R"], done + 1, "R", earlier))
    raise AssertionError("every conversation can be deleted")


def _after(said: int, turn: str) -> int | None:
    """What is last said once ``turn`` is kept, or None if it may not follow."""
    if said == NOTHING and turn in "sS":
        return SYSTEM
    role, then = NEXT[said]
    return then if turn.lower() == role[0] else None


def _read(turns: str, edits: bytearray) -> str:
    """The edits that lead from the whole conversation to its end."""
    out, done, said = [], len(turns), NOTHING
    while (edit := chr(edits[4 * done + said])) != " ":
        out.append(edit)
        if edit in "RI":
            said = NEXT[said][1]
        elif edit == "K":
            said = _after(said, turns[-done])
        done -= edit != "I"
    return "".join(out)


def _script(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each conversation's codes in order and give its edits, one row each."""
    turns = []
    for batch in batches:
        for key, code, last in zip(*(c.to_pylist() for c in batch.columns)):
            turns.append(code)
            if last:
                yield from _steps(key, "".join(turns))
                turns = []


def _steps(key: int, turns: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    place, said, rows = 0, NOTHING, []
    for step, edit in enumerate(lightest_repair(turns)[1]):
        place += edit != "I"
        role = NEXT[said][0] if edit in "RI" else None
        if edit != "D":
            said = _after(said, turns[place - 1]) if edit == "K" else NEXT[said][1]
        rows.append((key, step, place if edit != "I" else None, edit, role))
        if len(rows) == size:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


_EDITS = pa.schema([("key", pa.int64()), ("step", pa.int32()), ("at", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _EDITS)], schema=_EDITS)


def repair(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The cheapest repair of every conversation, one row for each edit in order.

    ``edit`` is K (kept), R (given the role in ``role``), D (deleted) or I (an empty turn,
    inserted); without the D rows, ``role`` and ``text`` by ``step`` are the repaired
    conversation.  ``cost`` is the edit's price.  The columns of :func:`numbered` say what was
    wrong.  Keys are integers.
    """
    known = numbered(turns, key)
    initial = F.left("role", F.lit(1))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
            .when(~initial.isin("s", "u", "a"), F.when(F.col("fault").isNull(), "x").otherwise("X"))
            .otherwise(F.when(F.col("fault").isNull(), initial).otherwise(F.upper(initial))))
    last = F.lead("place").over(Window.partitionBy(key).orderBy("place")).isNull()
    script = known.select(F.col(key).cast("long"), code, last).mapInArrow(_script, "key long, step int, at int, edit string, new_role string")
    price = F.create_map(*(F.lit(x) for pair in PRICES.items() for x in pair))[F.col("edit")]
    cut = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), CUT_SHORT).otherwise(0)
    joined = script.join(known, (script["key"] == known[key]) & (script["at"] == known["place"]), "left")
    return joined.select(
        F.col("key").alias(key), "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), (price + cut).alias("cost"), "turn", "fault", "jump", "clash")


_SUMMARY = pa.schema([("key", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the edits of each conversation in order; between rows, only sums and a running digest are held."""
    state = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if state is None:
                state = {"faults": {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}, "turns": 0, "least": None, "most": None,
                         "clashes": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(), "lines": 0}
            state["faults"][row["fault"]] += 1
            state["clashes"] += bool(row["clash"])
            state["cost"] += row["cost"]
            state["audit"].append(row["edit"])
            if row["turn"] is not None:
                state["turns"] += row["jump"]
                state["least"] = row["turn"] if state["least"] is None else state["least"]
                state["most"] = row["turn"]
            if row["edit"] != "D":
                state["digest"].update(f"{chr(10) if state['lines'] else ''}{row['role']}:{row['text']}".encode())
                state["lines"] += 1
            if row["last"]:
                gaps = 0 if state["least"] is None else state["most"] - state["least"] + 1 - state["turns"]
                faults = state["faults"]
                done.append((row["key"], gaps, faults["blank"], faults["duplicate"], faults["truncated"], state["clashes"],
                             state["cost"], "".join(state["audit"]), state["digest"].hexdigest()))
                state = None
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _SUMMARY)], schema=_SUMMARY)


def summaries(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair`.

    ``gaps`` counts turn numbers missing between the lowest and the highest; ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` speakers who may not follow one another.
    ``audit`` is the edits' initials, ``cost`` their price, and ``repaired_sha256`` the
    digest of the repaired turns, written ``role:text`` and joined by newlines.
    """
    last = F.lead("step").over(Window.partitionBy(key).orderBy("step")).isNull().alias("last")
    rows = repaired.select(F.col(key).alias("key"), "edit", "role", "text", "cost", "turn", "fault", "jump", "clash", last)
    found = rows.mapInArrow(_summarise, "key long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return found.withColumnRenamed("key", key)
