"""The availability countdown run continuously over arriving probes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keepwell.session import ship_package

EVENT_SCHEMA = "site bigint, ts_us bigint, event string, attempts_left int, ping_ok boolean"
STATE_SCHEMA = "counter int, last_ts_us bigint"
UNKNOWN = -1


def countdown_events(retries: int = 3):
    """The per-site state function: keeps the countdown and the time of the last
    applied probe; probes not later than that are ignored."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counter, last = (state.get if state.exists else (UNKNOWN, None))
        # A site has few probes in a micro-batch: plain tuples take far less time than tables.
        probes = [probe for batch in batches for probe in zip(*(batch[c].tolist() for c in ("ts_us", "event_id", "ok", "ping_ok")))]
        probes.sort(key=lambda probe: (probe[0], pd.isna(probe[1]), probe[1]))
        out = []
        for ts_us, _, ok, ping in probes:
            if last is not None and ts_us <= last:
                continue
            last = int(ts_us)
            event = None
            if ok:
                if counter == 0:
                    event = "ONLINE"
                elif 0 < counter < retries:
                    event = "RECOVERED"
                counter = retries
            elif counter in (UNKNOWN, 0):
                counter = 0
            else:
                counter -= 1
                event = "OFFLINE" if counter == 0 else "DEGRADED"
            if event:
                out.append((key[0], last, event, counter, (None if pd.isna(ping) else bool(ping)) if event == "OFFLINE" else None))
        state.update((counter, last))
        if out:
            yield pd.DataFrame(out, columns=["site", "ts_us", "event", "attempts_left", "ping_ok"])

    return update


def uptime_stream(probes: DataFrame, retries: int = 3) -> DataFrame:
    """Availability events from a stream of probes (site, ts, ok, ping_ok, event_id),
    with one countdown per site held in state across micro-batches and restarts."""
    ship_package(probes.sparkSession)
    keyed = probes.select("site", F.unix_micros("ts").alias("ts_us"), "ok", "ping_ok", "event_id").filter(F.col("ts_us").isNotNull())
    events = keyed.groupBy("site").applyInPandasWithState(
        countdown_events(retries), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return events.select("site", F.timestamp_micros("ts_us").alias("ts"), "event", "attempts_left", "ping_ok")
