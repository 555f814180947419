import pandas as pd

from keepwell.streaming.uptime import countdown_events


class State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_sites_without_an_event_return_no_table():
    update, state = countdown_events(), State()
    probes = lambda *rows: iter([pd.DataFrame(rows, columns=["ts_us", "event_id", "ok", "ping_ok"])])
    assert list(update((7,), probes((2, 2, True, True), (1, 1, True, True)), state)) == [] and state.get == (3, 2)
    (events,) = update((7,), probes((4, 4, True, None), (3, 3, False, True), (2, 5, False, True)), state)
    assert events.values.tolist() == [[7, 3, "DEGRADED", 2, None], [7, 4, "RECOVERED", 3, None]] and state.get == (3, 4)
