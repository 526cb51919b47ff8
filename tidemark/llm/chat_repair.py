"""Repairing the structure of chat transcripts at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn; roles are told apart by their first letter.
Edits and their costs:

    K  keep a turn                                 0
    R  give a turn the user's or assistant's role  2
    D  delete a turn                               3
    I  insert a user or assistant turn, no text    2

Blank turns and repeats of an earlier turn must be deleted; a turn that does
not end in a full stop, exclamation or question mark costs 1 more unless it is
deleted.  Of equally cheap repairs the one whose letters sort first is taken.

The repairs of a conversation are the paths through a lattice of (turns done,
last role).  They are found by auction: every node has a price, a path is
extended along an arc that its tip can pay for and otherwise contracted while
the tip's price rises, and prices that have converged are the cost of the
remaining repair.  Arcs whose cost is just the difference of two prices are
tight, and all cheapest repairs consist of those.

Turns are read in the order of their number (nulls first), then role and
text.  A null role or text counts as one space, a null conversation id is a
conversation of its own, and an empty table gives an empty result.  Turns
pass through a task one by one, so neither long texts nor long conversations
are held: what is kept per turn is a letter and a digest.  Only the four named
columns are read, so other columns may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tidemark.llm.common import map_batches, stored

WHITE = " \t\n\v\f\r"
ENDS = ".!?"
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A turn that has to go, among the letters that stand for turns.
GONE = "x"
#: The kind of the row that opens a conversation.
HEAD = 0
#: Repairs of conversations of up to SHORT turns are remembered, REMEMBERED at most.
SHORT, REMEMBERED = 64, 200_000
HELD_ROWS, HELD_CHARS = 5000, 5_000_000


def following(last: int) -> int:
    """The role an inserted or changed turn takes after ``last``."""
    return ASSISTANT if last == USER else USER


def arcs(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """The edits possible at a node, by letter: ``(letter, cost, next node)``."""
    at, last = node
    following_role = following(last)
    if at < len(turns):
        yield "D", 3, (at + 1, last)
    yield "I", 2, (at, following_role)
    if at < len(turns) and turns[at] != GONE:
        role, cut_short = ROLES.get(turns[at].lower()), turns[at].isupper()
        if role == following_role or (role == SYSTEM and last == START):
            yield "K", cut_short, (at + 1, role)
        yield "R", 2 + cut_short, (at + 1, following_role)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The cost and the edits, as letters, of the best repair.

    ``turns`` has a letter for each turn: the first of its role (any other
    letter for an unknown role), upper case if its text is cut short, or
    ``GONE``.  Paths start at the last turns first, so each ends at the first
    node whose price has converged."""
    end = len(turns)
    prices = {(at, last): 0 for at in range(end + 1) for last in range(4)}
    converged = {(end, START), (end, ASSISTANT)}
    for origin in sorted(prices, reverse=True):
        path = [origin]
        while (tip := path[-1]) not in converged:
            price, onward = min((cost + prices[node], node) for _, cost, node in arcs(turns, tip))
            if prices[tip] == price:
                path.append(onward)
            else:
                prices[tip] = price
                path = path[:-1] or path
        converged.update(path)
    node, edits = (0, START), []
    while node not in ((end, START), (end, ASSISTANT)):
        letter, node = next((e, to) for e, cost, to in arcs(turns, node) if cost + prices[to] == prices[node])
        edits.append(letter)
    return prices[0, START], "".join(edits)


def _in_order(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """Each conversation's head row, with a note in ``text``, and then its
    turns, in one partition."""
    heads = heads.select("id", F.lit(HEAD).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), "text")
    rows = turns.select("id", F.lit(HEAD + 1).alias("kind"), "turn", "role", "text").unionByName(heads)
    return rows.repartition("id").sortWithinPartitions("id", "kind", F.asc_nulls_first("turn"), "role", "text")


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)

    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= HELD_ROWS or chars >= HELD_CHARS:
            yield table()
            held, chars = [], 0
    if held:
        yield table()


def _per_conversation(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Run ``fn`` over the rows of each conversation; it returns rows that
    follow the conversation's id."""
    schema = StructType([StructField("id", df.schema["id"].dataType), *StructType.fromDDL(columns)])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return _tables(((key, *row) for key, group in groupby(rows, itemgetter(0)) for row in fn(group)), arrow)

    return map_batches(df, run, schema)


def _planned(remembered: dict[str, tuple[int, str]], rows: Iterator[tuple]) -> Iterator[tuple]:
    """The faults of one conversation, and the cost and edits of its repair."""
    letters, seen, before, first, last = [], set(), None, None, None
    distinct = blank = duplicate = truncated = illegal = 0
    for _, kind, turn, role, text in rows:
        if kind == HEAD:
            continue
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        letter = before if before in ROLES else "o"
        said = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        visible = text.rstrip(WHITE)
        if not visible:
            blank, letter = blank + 1, GONE
        elif said in seen:
            duplicate, letter = duplicate + 1, GONE
        elif visible[-1] not in ENDS:
            truncated, letter = truncated + 1, letter.upper()
        seen.add(said)
        letters.append(letter)
    turns = "".join(letters)
    repair = remembered.get(turns) or cheapest_repair(turns)
    if len(turns) <= SHORT and len(remembered) < REMEMBERED:
        remembered[turns] = repair
    yield 0 if first is None else last - first + 1 - distinct, blank, duplicate, truncated, illegal, *repair


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One conversation's turns after the edits that its head row names."""
    edits, at, place, spoken = "", 0, 0, START
    for _, kind, turn, role, text in rows:
        if kind == HEAD:
            edits = text
            changes = []
        else:
            changes = [(edits[at], turn, role, text)]
            at += 1
        while at < len(edits) and edits[at] == "I":
            changes.append(("I", None, "", ""))
            at += 1
        for edit, turn, role, text in changes:
            if edit == "D":
                continue
            spoken = ROLES[role[0]] if edit == "K" else following(spoken)
            yield place, turn, role if edit == "K" else NAMES[spoken], text, edit
            place += 1


def _renamed(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    plain = lambda name: F.coalesce(F.col(name), F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), plain(role_col).alias("role"), plain(text_col).alias("text"))


def plan_repairs(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id``, the number of missing turn numbers
    (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns, each
    counted for its first fault, of neighbours whose roles may not follow each
    other (``illegal``), and the ``cost`` and ``edits`` of the best repair.

    ``conversations`` may name, in its id column, conversations to report even
    if they have no turns."""
    rows = _renamed(turns, id_col, turn_col, role_col, text_col)
    ids = turns.limit(0) if conversations is None else conversations
    heads = ids.select(F.col(id_col).alias("id"), F.lit("").alias("text")).distinct()
    remembered: dict[str, tuple[int, str]] = {}
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
    return _per_conversation(_in_order(rows, heads), partial(_planned, remembered), columns)


def apply_repairs(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns ``(id, place, turn, role, text, edit)``.  Those of a
    conversation lie together and in order; inserted ones have no ``turn``."""
    rows = _renamed(turns, id_col, turn_col, role_col, text_col)
    heads = plans.select("id", F.col("edits").alias("text"))
    return _per_conversation(_in_order(rows, heads), _repaired, "place long, turn long, role string, text string, edit string")


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for _, place, _, role, text, _ in rows:
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation its faults, the best repair, and the digest of
    the repaired transcript."""
    plans = stored(plan_repairs(turns, conversations), "repairs")
    digests = _per_conversation(apply_repairs(turns, plans), _digest, "digest string").withColumnRenamed("id", "repaired_id")
    return plans.join(digests, F.col("id").eqNullSafe(F.col("repaired_id")), "left").select(
        F.col("id").alias("conv_id"),
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        F.col("edits").alias("audit"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
