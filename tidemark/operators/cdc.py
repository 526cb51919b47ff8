"""Change data capture: from log messages to current tables.

Messages carry a change envelope: ``data`` (an array of row images whose
values are text), ``old`` (previous values of changed fields, per element),
``database``, ``table``, ``type``, ``es`` (change time, epoch ms) and
``isDdl``.  The pipeline is

1. ``flatten``: parse the envelope once per message; undecodable messages go
   to a quarantine frame; every good message yields one row per element.
2. ``drop_redeliveries``: a message whose value bytes equal an earlier
   offset's is a redelivery.  It is found with an aggregate on the value
   (map-side combined), never by sorting a group of copies in one task.
3. ``apply_changes``: per key, the last change in ``(change_time,
   partition, offset, pos)`` order wins; a delete removes the key.  This is
   a ``max_by`` aggregate, which also combines map-side, so a hot key costs
   one row per map task after the partial step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import empty_text_map, utf8
from tidemark.functions.records import sole_json, timestamp_of_millis
from tidemark.sources.message_log import messages

ENVELOPE = (
    "data: array<map<string,string>>, old: array<map<string,string>>, database: string, "
    "table: string, type: string, es: bigint, isDdl: boolean"
)

#: The shop's database, as the log names it.
DATABASE = "shopdb"

CHANGE_ORDER = ["change_time", "partition", "offset", "pos"]


def _parsed(log: DataFrame, dedupe: bool = True) -> DataFrame:
    # One parse per message.  Text that is anything but one complete JSON
    # object has no envelope, and fields of the wrong type are null.
    # The parse sits in a one-row generator: filters on its fields then stay
    # above it instead of being pushed below with the parse copied into each
    # condition, so every message is parsed once.
    one = F.array(F.struct(sole_json(utf8("value"), ENVELOPE).alias("env")))
    return (messages(log) if dedupe else log).select("partition", "offset", "value", F.inline(one))


def _is_bad(env: Column) -> Column:
    """Null value, not a JSON object, or no data array on a non-DDL message."""
    return env.isNull() | (~F.coalesce(env["isDdl"], F.lit(False)) & env["data"].isNull())


def quarantine(log: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with their partition, offset and raw value."""
    p = _parsed(log)
    return p.where(_is_bad(F.col("env"))).select("partition", "offset", "value")


def flatten(log: DataFrame, keep_old: bool = False, dedupe: bool = True) -> DataFrame:
    """One row per element of ``data`` in every good, non-DDL message.

    ``db`` and ``table_name`` are trimmed and lower-cased, ``op`` is
    lower-cased, ``change_time`` is ``es`` as a timestamp and ``row`` is the
    element as a text map.  Redeliveries are kept; see ``drop_redeliveries``.
    """
    p = _parsed(log, dedupe)
    env = F.col("env")
    good = p.where(~_is_bad(env) & ~F.coalesce(env["isDdl"], F.lit(False)))
    exploded = good.select("partition", "offset", "env", F.posexplode(env["data"]).alias("pos", "elem"))
    cols = [
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        F.lower(F.trim(env["database"])).alias("db"),
        F.lower(F.trim(env["table"])).alias("table_name"),
        F.lower(env["type"]).alias("op"),
        timestamp_of_millis(env["es"]).alias("change_time"),
        F.col("elem").alias("row"),
    ]
    if keep_old:
        cols.append(F.try_element_at(env["old"], F.col("pos") + 1).alias("old"))
    return exploded.select(*cols)


def drop_redeliveries(log: DataFrame) -> DataFrame:
    """Keep, per partition and value, only the message at the lowest offset."""
    firsts = (
        log.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(F.min("offset").alias("offset"))
    )
    return firsts.select("topic", "partition", "offset", "value")


def changes(log: DataFrame, keep_old: bool = False) -> DataFrame:
    """Decoded row changes with redeliveries skipped: the input of every
    keyed table built from the log."""
    return flatten(drop_redeliveries(log), keep_old=keep_old, dedupe=False)


def table_changes(
    chg: DataFrame,
    table: str,
    ops: Sequence[str] = ("insert", "update", "delete"),
    database: str = DATABASE,
) -> DataFrame:
    return chg.where(
        (F.col("db") == database) & (F.col("table_name") == table) & F.col("op").isin(list(ops))
    )


def normalize(chg: DataFrame) -> DataFrame:
    """Uniform before/after images.  Insert: empty before.  Delete: empty
    after.  Update: before is the element with each field named in ``old``
    replaced by its old value.  Other operation types give no rows."""
    old = F.coalesce(F.col("old"), empty_text_map())
    before_update = F.transform_values(
        "row", lambda k, v: F.when(F.map_contains_key(old, k), F.element_at(old, k)).otherwise(v)
    )
    return chg.where(F.col("op").isin("insert", "update", "delete")).select(
        "partition",
        "offset",
        "pos",
        "db",
        "table_name",
        "op",
        F.when(F.col("op") == "insert", empty_text_map())
        .when(F.col("op") == "delete", F.col("row"))
        .otherwise(before_update)
        .alias("before"),
        F.when(F.col("op") == "delete", empty_text_map()).otherwise(F.col("row")).alias("after"),
    )


def apply_changes(
    snapshot: DataFrame | None,
    typed_changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Current rows after applying changes on top of a snapshot.

    ``typed_changes`` has ``keys``, ``value_cols``, ``op`` and the change
    order columns.  Per key the last change wins: insert and update set the
    row, delete removes it, a later insert restores it.  Only changes are
    aggregated; the snapshot, one row per key, joins the outcome, so a report
    that needs two columns reads two columns of it.
    """
    last = typed_changes.groupBy(*keys).agg(
        F.max_by(F.struct("op", *value_cols), F.struct(*CHANGE_ORDER)).alias("last")
    )
    kept = F.col("last.op") != "delete"
    if snapshot is None:
        return last.where(kept).select(*keys, *[F.col("last")[c].alias(c) for c in value_cols])
    unchanged = F.col("last").isNull()
    return (
        snapshot.select(*keys, *value_cols)
        .join(last, list(keys), "full")
        .where(unchanged | kept)
        .select(*keys, *[F.when(unchanged, F.col(c)).otherwise(F.col("last")[c]).alias(c) for c in value_cols])
    )


def apply_field_updates(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Mapping[str, str],
) -> DataFrame:
    """Field-by-field updates: each field named in an update image replaces
    the base value; the last update per (key, field) wins.  ``fields`` maps a
    column to its Spark type.  Keys absent from ``base`` are ignored."""
    entries = updates.select(
        F.col("row")[key].try_cast(base.schema[key].dataType).alias(key),
        F.explode("row").alias("field", "value"),
        *CHANGE_ORDER,
    ).where(F.col(key).isNotNull() & F.col("field").isin(list(fields)))
    order = F.struct(*[F.col(c) for c in CHANGE_ORDER])
    latest = entries.groupBy(key).agg(
        *[
            F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("field") == f, order)).alias(f"_u_{f}")
            for f in fields
        ]
    )
    out = base.join(latest, key, "left")
    return out.select(
        *[
            (
                F.when(F.col(f"_u_{c}").isNotNull(), _convert(F.col(f"_u_{c}.v"), fields[c])).otherwise(F.col(c))
                if c in fields
                else F.col(c)
            ).alias(c)
            for c in base.columns
        ]
    )


def _convert(text: Column, spark_type: str) -> Column:
    from tidemark.functions.columns import text_to_utc

    if spark_type == "timestamp":
        return text_to_utc(text)
    if spark_type == "string":
        return text
    return text.try_cast(spark_type)


def replicate_tables(
    snapshot: DataFrame | None,
    chg: DataFrame,
    table_regex: str,
    keys: Sequence[str],
    database: str | None = None,
    startup: str = "initial",
) -> DataFrame:
    """Merge every table whose name matches ``table_regex`` into one keyed
    target of text images.  ``startup='initial'`` starts from ``snapshot``
    (columns ``keys`` + ``row``); ``'latest'`` uses the log alone."""
    sel = chg.where(F.col("table_name").rlike(table_regex) & F.col("op").isin("insert", "update", "delete"))
    if database is not None:
        sel = sel.where(F.col("db") == database)
    typed = sel.select(*[F.col("row")[k].alias(k) for k in keys], "row", "op", *CHANGE_ORDER).where(
        F.col(keys[0]).isNotNull()
    )
    base = snapshot if startup == "initial" else None
    return apply_changes(base, typed, keys, ["row"])


# Debezium operation codes and the names they stand for.
DEBEZIUM_OPS = {"c": "create", "u": "update", "d": "delete", "r": "read"}

DEBEZIUM_ENVELOPE = "before map<string,string>, after map<string,string>, op string"


def debezium_normalize(log: DataFrame) -> DataFrame:
    """Normalize Debezium-style change messages: ``db`` and ``table_name``
    are the 2nd and 3rd parts of the dotted topic, ``before`` / ``after``
    are text maps (a missing image is the empty map) and ``op`` is the
    lower-case operation name.  Undecodable values give no rows."""
    one = F.array(F.struct(F.from_json(utf8("value"), DEBEZIUM_ENVELOPE).alias("env")))
    parsed = messages(log).select("topic", "partition", "offset", F.inline(one)).where(F.col("env.op").isNotNull())
    code = F.lower(F.col("env.op"))
    name = F.lit(None).cast("string")
    for c, n in DEBEZIUM_OPS.items():
        name = F.when(code == c, n).otherwise(name)
    return parsed.select(
        "partition",
        "offset",
        F.split_part(F.col("topic"), F.lit("."), F.lit(2)).alias("db"),
        F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table_name"),
        F.coalesce(F.col("env.before"), empty_text_map()).alias("before"),
        F.coalesce(F.col("env.after"), empty_text_map()).alias("after"),
        F.coalesce(name, code).alias("op"),
    )
