"""Word counts per event-time window, with state that ends with its window.

Spark's own windowed aggregation drops the rows of closed windows.  Here a
stateful function keeps the open windows' counts and passes late words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Parts into which the words of one window are dealt, so that a busy window is
#: spread over many tasks.
SHARES = 64

_COUNTED = "start long, share int, word string, n long, clock timestamp"
_RESULT = "window_start timestamp, window_end timestamp, word string, count long, late boolean"


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts without a time of their own, and a row without a word that tells the
    latest time.  Only the latter moves the watermark and can be dropped by it."""
    for rows in batches:
        counts = rows.groupby(["start", "share", "word"], as_index=False, dropna=False).size().rename(columns={"size": "n"})
        yield counts.assign(clock=pd.NaT)
        yield pd.DataFrame({"start": [None], "share": 0, "word": None, "n": 0, "clock": rows["ts"].max()})


def count_in_windows(words: DataFrame, seconds: int, delay: str) -> DataFrame:
    """Counts of a stream of ts and word, for a sink in update mode:
    window_start, window_end, word, count and late.  A window closes when the
    watermark, ``delay`` behind the latest ts, passes its end.

    Rows that are not late give the total so far of a word that the micro-batch
    changed, in a window that is still open.  Late rows give only the words that
    this micro-batch brought for a closed window, and leave no state.  Words
    without a time count as late, in a window without bounds."""
    width = seconds * 1_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(frames)).groupby("word")["n"].sum()  # leaves out rows without a word
        if new.empty:
            return
        start = key[0]
        late = pd.isna(start) or (start + width) // 1000 <= state.getCurrentWatermarkMs()
        if not late:
            old = pd.Series(*reversed(state.get), dtype="int64") if state.exists else pd.Series(dtype="int64")
            total = old.add(new, fill_value=0).astype("int64")
            state.update((total.index.tolist(), total.tolist()))
            state.setTimeoutTimestamp((int(start) + width) // 1000)
            new = total[new.index]
        bounds = [pd.NaT if pd.isna(start) else pd.Timestamp(int(start) + w, unit="us", tz="UTC") for w in (0, width)]
        yield pd.DataFrame({"window_start": bounds[0], "window_end": bounds[1], "word": new.index, "count": new.to_numpy(),
                            "late": late})

    micros = F.unix_micros("ts")
    placed = words.select((micros - F.pmod(micros, F.lit(width))).alias("start"),
                          F.pmod(F.xxhash64("word"), F.lit(SHARES)).cast("int").alias("share"), "word", "ts")
    return placed.mapInPandas(_count_batches, _COUNTED).withWatermark("clock", delay).groupBy("start", "share").applyInPandasWithState(
        update, _RESULT, "words array<string>, counts array<long>", "update", GroupStateTimeout.EventTimeTimeout)
