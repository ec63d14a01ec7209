"""Finding resends over several triggers: late copies count, redelivered ones do not count twice."""

from __future__ import annotations

import pandas as pd

from barsignals.streaming.stateful import resend_state


class HeldState:
    """The part of a group's state handle that the functions use."""
    def __init__(self):
        self.get = None

    @property
    def exists(self) -> bool:
        return self.get is not None

    def update(self, value: tuple) -> None:
        self.get = value


def run(function, state: HeldState, *triggers: pd.DataFrame) -> list[pd.DataFrame]:
    return [pd.concat([pd.DataFrame(), *function(("k",), iter([t]), state)]) for t in triggers]


def test_late_copies_are_not_lost():
    def copy(partition: int, offset: int, t: int) -> pd.DataFrame:
        return pd.DataFrame([{"topic": "prices", "partition": partition, "offset": offset, "_t": t, "symbol": "k", "timestamp": t}])

    kept = run(resend_state(60), HeldState(), copy(0, 5, 1_000), copy(0, 6, 1_050), copy(1, 1, 100), copy(1, 1, 100), copy(0, 7, 2_000))
    assert [len(k) for k in kept] == [1, 0, 1, 0, 1]
