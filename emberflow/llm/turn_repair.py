"""Repair of conversations with blank, repeated, cut off or misplaced turns.

A repaired conversation is empty, or one optional system turn and then user and assistant turns in alternation. Each turn
is kept (K, free), given another role (R, 1) or deleted (D, 2), and empty turns can be inserted (I, 5). Blank and
repeated turns must go; keeping a turn that lacks its end costs 5 more. Of the cheapest edits those whose letters
come first in ASCII order are taken.

They are found by iterative-deepening A*: a depth-first search tries the letters in ASCII order within a cost bound, which
rises to the least cost that was out of reach. A table keeps, for each turn and state in which the
search failed, the cost that is needed at least from there. The first path found is the answer. Long conversations are
searched in blocks from the last to the first, each with the costs of what follows, so that the work grows with their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.batches import Columns, by_column, map_columns

BLOCK = 64
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACE = " \t\n\r\x0b\x0c"
# States: nothing written yet, or the last turn is by the system (1), the user (2) or the assistant (3).
_WANTED, _AFTER = "uuau", (2, 2, 3, 2)
_TAILS = [(0, "", ()), (2 * INSERT, "II", ()), (INSERT, "I", ()), (0, "", ())]
_BATCH = 4096


def _search(turns: str, state: int, tails: list[tuple], needed: dict[tuple[int, int], int]) -> tuple[str, int]:
    """Cheapest edits of a block from a state, with the state at its end; ``needed`` is the table of failed states."""
    end = len(turns)
    least = [min(t[0] for t in tails)]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "-" or turn.isupper() else REROLE if turn == "o" else 0))
    least.reverse()

    def need(place: int, state: int) -> int:
        return needed.get((place, state), tails[state][0] if place == end else least[place])

    def descend(place: int, state: int, left: int) -> tuple[str, int] | None:
        if need(place, state) > left:
            return None
        if place == end:
            return "", state
        turn, after = turns[place], _AFTER[state]
        moves = [("D", DELETE, place + 1, state), ("I", INSERT, place, after)]
        if turn != "-":
            extra = CUT_OFF if turn.isupper() else 0
            if turn.lower() == _WANTED[state]:
                moves.append(("K", extra, place + 1, after))
            elif turn.lower() == "s" and state == 0:
                moves.append(("K", extra, place + 1, 1))
            moves.append(("R", REROLE + extra, place + 1, after))
        for letter, cost, *to in moves:
            found = descend(*to, left - cost)
            if found:
                return letter + found[0], found[1]
        needed[place, state] = min(cost + need(*to) for _, cost, *to in moves)
        return None

    while True:
        found = descend(0, state, need(0, state))
        if found:
            return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits.

    ``turns`` has a letter for each turn: the initial of its role (``s``, ``u`` or ``a``, ``o`` for others), in upper case if
    its end is missing, or ``-`` if it must go.
    """
    tails = _TAILS
    for begin in reversed(range(0, len(turns), BLOCK)):
        block, needed, before = turns[begin : begin + BLOCK], {}, []
        floor = min(t[0] for t in tails)
        near = [(t[0] - floor, *t[1:]) for t in tails]
        for state in range(4) if begin else (0,):
            letters, after = _search(block, state, near, needed)
            # Letters of later blocks stay linked, not copied, until the end.
            before.append((_cost(block, letters) + tails[after][0], letters, tails[after]))
        tails = before
    cost, parts, part = tails[0][0], [], tails[0]
    while part:
        parts.append(part[1])
        part = part[2]
    return cost, "".join(parts)


def _cost(turns: str, letters: str) -> int:
    """What a block's edits cost."""
    kept = zip(turns, letters.replace("I", ""), strict=True)
    fixed = INSERT * letters.count("I") + DELETE * letters.count("D") + REROLE * letters.count("R")
    return fixed + sum(CUT_OFF for turn, letter in kept if letter != "D" and turn.isupper())


def _rows(batches: Iterator[Columns]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.values(), strict=True)


def _in_batches(names: list[str], rows: Iterator[tuple]) -> Iterator[Columns]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield by_column(names, held)
            held = []
    yield by_column(names, held)


def _turns(rows: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled)


def find_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault), ``illegal`` (neighbours that can't follow each other), ``cost`` and ``audit`` (the edits' letters).
    Turns are taken by number, nulls first, then by role and text. A null role or text counts as one space; rows without an
    id form one conversation; other columns are ignored; an empty table gives no rows. A task reads a conversation
    as a stream and holds a letter and a hash of each turn, not its text.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def repair(conv_id, turns: Iterator[tuple]) -> tuple:
        letters, seen, numbers, last_number, first_number = [], set(), 0, None, None
        blank = duplicate = truncated = illegal = 0
        before = None
        for _, number, role, text in turns:
            if number is not None and number != last_number:
                first_number = number if numbers == 0 else first_number
                last_number, numbers = number, numbers + 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            words = text.rstrip(SPACE)
            key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
            if not words:
                blank += 1
                letters.append("-")
            elif key in seen:
                duplicate += 1
                letters.append("-")
            elif words[-1] not in ".!?":
                truncated += 1
                letters.append(initial.upper())
            else:
                letters.append(initial)
            seen.add(key)
        gaps = last_number - first_number + 1 - numbers if numbers else 0
        return conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(letters))

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        by_conversation = groupby(_rows(batches), itemgetter(0))
        yield from _in_batches(names, (repair(conv_id, turns) for conv_id, turns in by_conversation))

    ordered = _turns(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = ", ".join(f"{n} bigint" for n in names[1:-1])
    return map_columns(ordered, run, f"conv_id {id_type}, {counts}, audit string")


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations of ``rows`` after the edits that ``find_repairs`` found for them.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text`` of each remaining turn. A conversation's turns lie in one
    partition, in order. A conversation of which nothing remains has no rows.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "role", "text"]

    def edit(turns: Iterator[tuple]) -> Iterator[tuple]:
        place, before = 0, "s"
        conv_id, *_, audit = next(turns)
        for letter in audit:
            role, text = (None, "") if letter == "I" else next(turns)[3:]
            if letter == "D":
                continue
            if letter != "K":
                role = "assistant" if before == "u" else "user"
            yield conv_id, place, role, text
            place, before = place + 1, role[:1]

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        conversations = groupby(_rows(batches), itemgetter(0))
        yield from _in_batches(names, (turn for _, turns in conversations for turn in edit(turns)))

    # The letters come first in each conversation, then its turns.
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = audits.unionByName(_turns(rows).withColumn("kind", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return map_columns(ordered, run, f"conv_id {id_type}, place bigint, role string, text string")
