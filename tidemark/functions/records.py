"""Column expressions for raw records: collector log lines, tab-separated
usage lines and the binary member message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A collector line is six whitespace-separated prefix tokens (date, time,
# thread, level, class, dash) followed by the JSON payload.
PAYLOAD_AFTER_PREFIX = r"(?s)^\S*\s+\S+\s+\S+\s+\S+\s+\S+\s+\S+\s+(.*)$"


def log_payload(line: Column) -> Column:
    """The text after the sixth run of whitespace (spaces kept), or null."""
    p = F.regexp_extract(line, PAYLOAD_AFTER_PREFIX, 1)
    return F.when(line.rlike(PAYLOAD_AFTER_PREFIX), p)


def sole_json(text: Column, fields: str) -> Column:
    """The text's JSON object with the given fields, or null when the text
    is anything but one complete object.

    Spark's JSON functions stop reading after the first value, so the text is
    parsed as the first element of an array that ends with a marker: whatever
    follows the object breaks the array or leaves the marker out of place."""
    listed = F.concat(F.lit("["), text, F.lit(',{"end_of_text":true}]'))
    items = F.from_json(listed, f"array<struct<{fields}, end_of_text: boolean>>")
    return F.when((F.size(items) == 2) & F.get(items, F.lit(1))["end_of_text"], F.get(items, F.lit(0)))


def json_object(payload: Column) -> Column:
    """True when the payload is one complete JSON object."""
    return F.json_object_keys(payload).isNotNull() & sole_json(payload, "unread: string").isNotNull()


def epoch_ms_text(text: Column) -> Column:
    """A JSON number given in milliseconds, as bigint; anything else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def timestamp_of_millis(ms: Column) -> Column:
    """A time from epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column) -> Column:
    ts = timestamp_of_millis(ms)
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def strip_trailing_tabs(line: Column) -> Column:
    return F.regexp_replace(line, r"\t+$", "")


def tab_fields(line: Column) -> Column:
    return F.split(strip_trailing_tabs(line), "\t", -1)


def integer_text(text: Column) -> Column:
    """Base-10 integer text as bigint, null for anything else."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def be_int32_hex(v: Column) -> Column:
    """Low 32 bits of an integer as 8 hex digits, big-endian two's complement."""
    return F.lpad(F.hex(v.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def encode_id_name(user_id: Column, name: Column) -> Column:
    """4-byte id, 4-byte UTF-8 length, then the name's bytes (a null name is
    empty); a null id gives a null message."""
    body = F.coalesce(F.encode(name, "UTF-8"), F.lit(b"").cast("binary"))
    hexed = F.concat(be_int32_hex(user_id), be_int32_hex(F.octet_length(body)), F.hex(body))
    return F.when(user_id.isNotNull(), F.unhex(hexed))


def _int32_at(payload: Column, pos: int) -> Column:
    u = F.conv(F.hex(F.substring(payload, pos, 4)), 16, 10).cast("bigint")
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u)


def decode_id(payload: Column) -> Column:
    return _int32_at(payload, 1).cast("int")


def decode_name(payload: Column) -> Column:
    n = _int32_at(payload, 5)
    return F.decode(F.substring(payload, F.lit(9), n.cast("int")), "UTF-8")
