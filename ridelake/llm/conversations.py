"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation may open with a system turn, then user and assistant take turns, and
the assistant has the last word. The repair with the least cost is found from one symbol
for each turn: its role and its fault. Equal symbols in a row are taken as one run, and the
powers of a symbol's cost table carry the costs over a run in a few steps.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keys import number_rows

# Costs of the edits. A turn that is cut off costs as much as an insertion unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = ("user", "assistant")
# What stands last so far: nothing, a system turn, a user turn, an assistant turn. After each, the place
# reached by a turn of the role that is due, and what a conversation that ends there still lacks.
_DUE = (2, 2, 3, 2)
_ENDS = ("", "UA", "A", "")
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Turns taken together when a long conversation's symbols are put in order.
BLOCK = 4096
_SYMBOLS = "ABCDEFGHIJKLMNOP"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def _steps(symbol: str, place: int) -> list[tuple[str, int, float]]:
    """What may be done with a turn: ``(edit, place reached, cost)`` by letter of the audit; ``d`` is a turn that has to go."""
    steps = [("D", place, DELETE)]
    if symbol != "d":
        extra = CUT_OFF if symbol.isupper() else 0
        if place in _KEPT.get(symbol.lower(), {}):
            steps.append(("K", _KEPT[symbol.lower()][place], extra))
        steps.append(("ua"[_DUE[place] - 2], _DUE[place], REROLE + extra))
    return steps


@functools.cache
def _power(symbol: str, doublings: int) -> tuple[tuple[float, ...], ...]:
    """Least costs from each place to each other over ``2 ** doublings`` turns of one symbol."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(tuple(min(a + half[k][t] for k, a in enumerate(row)) for t in range(4)) for row in half)
    table = [[math.inf] * 4 for _ in range(4)]
    for place in range(4):
        before, paid = place, 0
        for _ in range(3):
            for _, reached, cost in _steps(symbol, before):
                table[place][reached] = min(table[place][reached], paid + cost)
            before, paid = _DUE[before], paid + INSERT
    return tuple(map(tuple, table))


def _back(symbol: str, turns: int, ahead: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs from each place before a run, given those after it."""
    for k in range(turns.bit_length()):
        if turns >> k & 1:
            ahead = tuple(min(a + b for a, b in zip(row, ahead)) for row in _power(symbol, k))
    return ahead


@functools.lru_cache(1 << 16)
def _unrolled(symbol: str, turns: int, place: int, ahead: tuple[float, ...]) -> tuple[str, int]:
    """The edits of a run and the place reached: among the cheapest those first in the alphabet of the audit.

    ``ahead`` has the costs after the run, less a constant. Halves of a run often meet the same
    case again, and are then taken from memory.
    """
    if turns > 1:
        half = 1 << (turns - 1).bit_length() - 1
        first, between = _unrolled(symbol, turns - half, place, _level(_back(symbol, half, ahead)))
        rest, end = _unrolled(symbol, half, between, ahead)
        return first + rest, end
    edits = ""
    while True:
        goal = _back(symbol, 1, ahead)
        options = {("R" if edit in "ua" else edit): (edit, reached) for edit, reached, cost in _steps(symbol, place) if cost + ahead[reached] == goal[place]}
        if INSERT + goal[_DUE[place]] == goal[place]:
            options["I"] = ("UA"[_DUE[place] - 2], None)
        edit, reached = options[min(options)]
        edits += edit
        if reached is not None:
            return edits, reached
        place = _DUE[place]


def _level(costs: tuple[float, ...]) -> tuple[float, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(symbols: str) -> tuple[str, int]:
    """Edits that repair a conversation, and their cost.

    ``symbols`` has a letter for each turn: ``s``, ``u`` or ``a`` for its role, ``x`` for another one, a capital if the turn is
    cut off, and ``d`` if it has to be deleted. Edits are ``K`` keep, ``D`` delete, ``u`` or ``a`` give that role, ``U`` or ``A`` insert such a turn.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in itertools.groupby(symbols)]
    costs = tuple(float(INSERT * len(end)) for end in _ENDS)
    ahead = [costs]
    for symbol, turns in reversed(runs):
        costs = _back(symbol, turns, costs)
        ahead.append(costs)
    place, edits = 0, []
    for (symbol, turns), after in zip(runs, reversed(ahead[:-1])):
        part, place = _unrolled(symbol, turns, place, _level(after))
        edits.append(part)
    return "".join(edits) + _ENDS[place], int(costs[0])


def _repairs(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(s) for s in symbols], columns=["edits", "cost"])


def _joined(order: str, part: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda x: x[part]), "")


def ordered_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns as ``(conversation, turn, role, text, place)``, each conversation's places following each other.

    Turns go by number, those without one first; equal numbers by role, then text. A null role
    or text is empty. Long conversations are ordered by several tasks.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return number_rows(rows, [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], id_col="place")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``ordered_turns``, and its cheapest repair.

    Returns ``conversation``, ``first_place``, ``n_turns``, ``gaps`` (missing numbers between the first and last turn),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles don't follow each other), ``cost``, ``edits``
    and ``audit``, the initials of the edits: Keep, Delete, Rerole, Insert. A turn is blank without
    a visible character, a duplicate if its role and text stood earlier, and truncated unless its last
    visible character ends a sentence. Only symbols are gathered, one letter a turn, like the audit itself.
    """
    said = F.struct(F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2"))
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    marks = turns.select("conversation", "place", said.alias("said"), F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1).alias("class"),
                         (~F.col("text").rlike(_NO_SPACE)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    first = marks.groupBy("conversation", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("cut"), 3).otherwise(0)
    symbols = marks.join(first, "place", "left").select("conversation", "place", F.substring(F.lit(_SYMBOLS), (F.col("class") * 4 + fault + 1).cast("int"), F.lit(1)).alias("symbol"))
    blocks = symbols.groupBy("conversation", F.floor(F.col("place") / BLOCK).alias("block")).agg(_joined("place", "symbol").alias("symbols"), F.min("place").alias("start"))
    whole = blocks.groupBy("conversation").agg(_joined("block", "symbols").alias("symbols"), F.min("start").alias("first_place"))
    numbers = turns.groupBy(F.col("conversation").alias("numbered")).agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    classes, size = F.translate("symbols", _SYMBOLS, "ssssuuuuaaaaxxxx"), F.char_length("symbols")

    def count(letters: str) -> Column:
        return (size - F.char_length(F.translate("symbols", letters, ""))).cast("long")

    repaired = whole.withColumn("repair", F.pandas_udf(_repairs, "edits string, cost long")(F.translate("symbols", _SYMBOLS, "sddSuddUaddAxddX")))
    return repaired.join(numbers, F.col("conversation").eqNullSafe(F.col("numbered"))).select(
        "conversation", "first_place", size.cast("long").alias("n_turns"), "gaps", count("BFJN").alias("blank"), count("CGKO").alias("duplicate"), count("DHLP").alias("truncated"),
        (size - 1 - F.regexp_count(classes, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"), F.col("repair.cost").alias("cost"), F.col("repair.edits").alias("edits"),
        F.translate("repair.edits", "uaUA", "RRII").alias("audit"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: ``(conversation, place, step, role, text, edit)``, to be read by ``place`` and ``step``.

    Inserted turns have no text, and stand at the place of the turn that they come before, or of
    the last one.
    """
    parts = plans.select("first_place", F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[DKua](?:[UA]+$)?"), F.lit(0))).alias("nth", "part"))
    parts = parts.select((F.col("first_place") + F.col("nth")).alias("place"), "part")
    steps = turns.join(parts, "place").select("conversation", "place", "role", "text", F.posexplode(F.split("part", "")).alias("step", "edit")).where("edit NOT IN ('D', '')")
    role = F.when(F.lower("edit") == "u", ROLES[0]).when(F.lower("edit") == "a", ROLES[1]).otherwise(F.col("role"))
    return steps.select("conversation", "place", "step", role.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"), F.translate("edit", "uaUA", "RRII").alias("edit"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines ``role:text``: ``(conversation, sha256)``.

    A digest needs the lines in order, so a conversation passes through one task, but a few
    lines at a time.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conversation").type
            for name, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if digest is not None and name == now:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = name, hashlib.sha256(line.encode())
            yield rows(done, kind)
        if digest is not None:
            yield rows([(now, digest.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name for name, _ in done], kind), pa.array([sha for _, sha in done], pa.string())], ["conversation", "sha256"])

    lines = repaired.select("conversation", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = repaired.schema["conversation"].dataType.simpleString()
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    return ordered.select("conversation", "line").mapInArrow(stream, f"conversation {kind}, sha256 string")
