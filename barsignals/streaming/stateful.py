"""Finding resends in a stream, with the last arrival of each message as state.

A resend is told from its copies only, so each message has a state of its own (`applyInPandasWithState`). Its function
sorts the trigger's copies by arrival, skips records it has already processed (delivered again after a
failure, or repeated rows), and keeps the last arrival and the highest offset of each topic partition. A record that
comes late, from a topic or partition that lags behind, has a new offset there and counts. Offsets and state are
checkpointed together by Structured Streaming.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Group functions travel to executors by value, so workers need only pandas and numpy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESEND_OUT = "topic string, partition int, offset bigint, symbol string, timestamp timestamp"
_RESEND_STATE = "last_arrival bigint, seen string"


def _new_rows(pdf: pd.DataFrame, seen: str, order: list[str]) -> tuple[pd.DataFrame, str]:
    """Rows in `order` whose offsets are above those in `seen`, each once, and `seen` brought up to date.

    `seen` is a JSON object with the highest offset of each topic partition. Offsets only grow within one.
    """
    highest = json.loads(seen)
    pdf = pdf.sort_values(order, kind="mergesort").drop_duplicates(subset=["topic", "partition", "offset"])
    source = pdf["topic"] + "/" + pdf["partition"].astype(str)
    pdf = pdf[pdf["offset"] > source.map(highest).fillna(-1)]
    highest |= {k: int(v) for k, v in pdf["offset"].groupby(source).max().items()}
    return pdf, json.dumps(highest)


def resend_state(window_micros: int):
    """Group function: per (topic, key, value), keep records not within `window_micros` after an earlier copy.

    A copy that arrived before the last one known is kept: no record is lost for being late.
    """
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, seen = state.get if state.exists else (None, "{}")
        rows, seen = _new_rows(pd.concat(list(pdfs), ignore_index=True), seen, ["_t", "partition", "offset"])
        if rows.empty:
            return
        t = rows["_t"].to_numpy(dtype="int64")
        since = np.diff(t, prepend=t[0] - window_micros - 1 if last is None else last)
        state.update((int(max(t[-1], t[-1] if last is None else last)), seen))
        kept = rows[(since < 0) | (since > window_micros)]
        if not kept.empty:
            yield kept[["topic", "partition", "offset", "symbol", "timestamp"]]

    return fn


def dedupe_resends_stream(records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Records that are not resends: no copy (same topic, key, value) arrived up to `window_seconds` before.

    This needs no sink of its own, but calls Python for each message; `jobs.dedupe_resends` suits busy topics.
    Every distinct message keeps its last arrival and offsets as state for as long as the stream runs. A
    watermark would bound that, but it would drop records that come late.
    """
    r = records.withColumn("_t", F.unix_micros("timestamp")).withColumn("symbol", F.col("key").cast("string"))
    cols = ["topic", "key", "value", "partition", "offset", "_t", "symbol", "timestamp"]
    return (r.select(*cols).groupBy("topic", "key", "value")
            .applyInPandasWithState(resend_state(window_seconds * 1_000_000), RESEND_OUT, _RESEND_STATE,
                                    "append", GroupStateTimeout.NoTimeout))
