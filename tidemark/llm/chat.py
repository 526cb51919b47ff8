"""Chat transcripts as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted, adjacent
turns of one role are merged into a message, and the messages are joined
into one string:

    <|start_header_id|>role<|end_header_id|>text<|turn|>text<|eot_id|>

Control strings inside a role or text get a backslash after their first
character, and backslashes are doubled, so a text can neither open nor close
a turn, and everything reads back exactly.  Control strings of other common
templates are escaped as well.

Null roles and texts count as empty; a null turn number sorts first, and
turns with equal numbers sort by role and text.  A null conversation id is a
conversation of its own.  One task formats one conversation, as its result
is a single string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, NAMED, TURN, END = "<|start_header_id|>", "<|end_header_id|>", "<|turn|>", "<|eot_id|>"
#: First character, and what follows it, of this template's control strings and those of others.
CONTROL = r"([<\[])(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with every control string broken up."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _messages(turns: Column) -> Column:
    """Runs of adjacent turns of one role, as arrays of turns."""
    numbers = F.sequence(F.lit(1), F.size(turns))
    starts = F.filter(numbers, lambda i: (i == 1) | (F.get(turns, i - 1)["role"] != F.get(turns, i - 2)["role"]))
    return F.transform(starts, lambda s, k: F.slice(turns, s, F.coalesce(F.get(starts, k + 1), F.size(turns) + 1) - s))


def _segments(message: Column) -> Column:
    """A message as segments of text with their place in the loss."""
    role = F.get(message, F.lit(0))["role"]
    fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
    texts = F.transform(
        message,
        lambda t, i: F.array(
            fixed(F.when(i == 0, F.concat(F.lit(HEAD), escape(role), F.lit(NAMED))).otherwise(TURN)),
            F.struct(escape(t["text"]).alias("text"), (role == TRAINED_ROLE).alias("trained")),
        ),
    )
    return F.concat(F.flatten(texts), F.array(fixed(F.lit(END))))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, formatted, loss_mask)`` per conversation.  The mask gives runs
    of characters, in order, and whether they count in the training loss."""
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    chats = chats.select("id", F.flatten(F.transform(_messages(F.col("turns")), _segments)).alias("segments"))
    return chats.select(
        "id",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        F.transform("segments", lambda s: F.struct(F.length(s["text"]).alias("chars"), s["trained"].alias("trained"))).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    messages = F.split(formatted, r"<\|eot_id\|>")
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|end_header_id\|>")
        role = unescape(F.substr(F.get(parts, F.lit(0)), F.lit(len(HEAD) + 1)))
        texts = F.split(F.get(parts, F.lit(1)), r"<\|turn\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    start = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<string>)").alias("texts"))

    def step(state: Column, run: Column) -> Column:
        text = F.array(unescape(F.substr(formatted, state["at"], run["chars"])))
        return F.struct(
            (state["at"] + run["chars"]).alias("at"),
            F.when(run["trained"], F.concat(state["texts"], text)).otherwise(state["texts"]).alias("texts"),
        )

    return F.aggregate(loss_mask, start, step, lambda state: state["texts"])


def chat_report(turns: DataFrame) -> DataFrame:
    """For each conversation, what its formatted text reads back as."""
    chats = format_chats(turns).select(
        "id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained_texts(F.col("formatted"), F.col("loss_mask")), "").alias("trained")
    )
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
