"""Each event of a key with the one before it, kept right as events arrive in
any order.

Events are held in pieces of state by hour, so a busy key is spread over
tasks.  A late event takes back the pair that it splits and adds two.  The
first and last event of a key in every hour go to a state without hours, which
pairs the hours' ends.  A piece of state serves many keys, since most have only
a few events in an hour and each piece is read and written by itself."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.state import in_lists, keyed_lists, listed

HOUR_US = 3_600_000_000
#: The lane of rows about the ends of hours; pairs have the lane of their hour.
ENDS = -1
#: The keys of an hour are dealt into so many pieces of state, and those of the hours' ends.
HOUR_SHARES, END_SHARES = 8, 2048
PAIR = Row("key", "t", "event", "previous", "n")
PAIR_SCHEMA = "key bigint, t bigint, event string, previous string, n int"
HOUR_PAIR = Row(*PAIR, "lane", "hour", "version", "last")
HOUR_PAIR_SCHEMA = f"{PAIR_SCHEMA}, lane bigint, hour bigint, version bigint, last string"


def _changed(before: dict, after: dict) -> Iterator[tuple[int, tuple]]:
    """Entries to take back (-1) and to add (1)."""
    for sign, here, there in ((-1, before, after), (1, after, before)):
        for place, entry in here.items():
            if there.get(place) != entry:
                yield sign, entry


class HourPairs(StatefulProcessor):
    """The events of an hour, in order for each key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getValueState("events", "version bigint, key array<bigint>, t array<bigint>, place array<string>, event array<string>")

    @staticmethod
    def pairs(events: list[tuple]) -> dict:
        return {(t, place): (t, event, previous[2]) for previous, (t, place, event) in zip(events, events[1:])}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        lane = key[1]
        version, *columns = self.events.get() if self.events.exists() else (0, [], [], [], [])
        held, added, sent = defaultdict(list), defaultdict(list), []
        for who, *event in zip(*columns):
            held[who].append(tuple(event))
        for who, *event in listed(rows, "key", "t", "place", "event"):
            added[who].append(tuple(event))
        for who, new in added.items():
            before = held[who]
            events = held[who] = sorted(before + new)
            for sign, (t, event, previous) in _changed(self.pairs(before), self.pairs(events)):
                sent.append(HOUR_PAIR(who, t, event, previous, sign, lane, None, None, None))
            if events[:1] + events[-1:] != before[:1] + before[-1:]:
                sent.append(HOUR_PAIR(who, events[0][0], events[0][2], None, 0, ENDS, lane, version + 1, events[-1][2]))
        self.events.update((version + 1, *map(list, zip(*((who, *event) for who, events in held.items() for event in events)))))
        yield from in_lists(HOUR_PAIR, sent)

    def close(self) -> None:
        pass


class HourEnds(StatefulProcessor):
    """The first and last events of each key's hours; pairs pass through."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getValueState("hours", "key array<bigint>, hour array<bigint>, version array<bigint>, t array<bigint>, event array<string>, last array<string>")

    @staticmethod
    def pairs(hours: dict) -> dict:
        order = sorted(hours)
        return {hour: (*hours[hour][1:3], hours[previous][3]) for previous, hour in zip(order, order[1:])}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[1] != ENDS:
            yield from (PAIR(*(row[name] for name in PAIR)) for row in rows)
            return
        held, added, sent = defaultdict(dict), defaultdict(list), []
        for who, hour, *values in zip(*self.hours.get()) if self.hours.exists() else ():
            held[who][hour] = tuple(values)
        for who, hour, *values in listed(rows, "key", "hour", "version", "t", "event", "last"):
            added[who].append((hour, tuple(values)))
        for who, new in added.items():
            hours = held[who]
            before = self.pairs(hours)
            for hour, values in new:
                if hour not in hours or hours[hour][0] < values[0]:
                    hours[hour] = values
            for sign, (t, event, previous) in _changed(before, self.pairs(hours)):
                sent.append(PAIR(who, t, event, previous, sign))
        self.hours.update(tuple(map(list, zip(*((who, hour, *values) for who, hours in held.items() for hour, values in hours.items())))))
        yield from in_lists(PAIR, sent)

    def close(self) -> None:
        pass


def event_pairs(events: DataFrame) -> DataFrame:
    """From a stream ``(key, t, place, event)``, with ``t`` in microseconds and
    ``place`` as text that orders equal times: rows ``(key, t, event, previous,
    n)`` that add up to one for each event and its predecessor."""
    share = lambda n: F.pmod(F.xxhash64("key"), F.lit(n))
    lanes = events.withColumns({"lane": F.floor(F.col("t") / F.lit(HOUR_US)).cast("bigint"), "share": share(HOUR_SHARES)})
    hours = keyed_lists(lanes, ["share", "lane"], HourPairs(), HOUR_PAIR_SCHEMA)
    dealt = hours.withColumn("share", F.when(F.col("lane") == ENDS, share(END_SHARES)).otherwise(share(HOUR_SHARES)))
    return keyed_lists(dealt, ["share", "lane"], HourEnds(), PAIR_SCHEMA)
