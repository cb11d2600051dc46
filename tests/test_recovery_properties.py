"""Properties of recovery on generated logs: applying a conflict-free plan to the
current state gives the state at T, and the plan ignores row order and repeats."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from stratalog.operators import recovery as R
from stratalog.schemas import OBJECT_EVENTS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)
T = "2026-03-01T00:00:05Z"
T_DT = BASE + dt.timedelta(seconds=5)

event = st.tuples(st.sampled_from(["Object Created", "Object Deleted"]),
                  st.integers(min_value=0, max_value=9),          # second
                  st.one_of(st.none(), st.integers(0, 300)))      # sequencer
objects = st.lists(st.lists(event, min_size=1, max_size=5), min_size=5, max_size=25)


def _rows(objs):
    rows = []
    for o, events in enumerate(objs):
        for i, (name, sec, seq) in enumerate(events):
            t = BASE + dt.timedelta(seconds=sec)
            rows.append(("b", f"k{o}", f"v{o}-{i}", name, t, None if seq is None else format(seq, "X"),
                         None, t))
    return rows


def _live(events_at_top):
    """Live version of a state: its single created event, or None if absent/deleted."""
    if not events_at_top:
        return None
    (name, version), = events_at_top
    return version if name == "Object Created" else None


def _state(rows, key, bound=None):
    mine = [r for r in rows if r[1] == key and (bound is None or r[4] <= bound)]
    if not mine:
        return []
    top_t = max(r[4] for r in mine)
    at_top = [r for r in mine if r[4] == top_t]
    top_seq = max(int(r[5], 16) if r[5] else 0 for r in at_top)
    return sorted({(r[3], r[2]) for r in at_top if (int(r[5], 16) if r[5] else 0) == top_seq})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(objects)
def test_applying_plan_restores_state_at_t(spark, objs):
    rows = _rows(objs)
    log = spark.createDataFrame(rows, OBJECT_EVENTS)
    plan = {r.key: (r.action, r.version) for r in R.recovery_plan(log, T).collect()}
    for o in range(len(objs)):
        key = f"k{o}"
        at, now = _state(rows, key, T_DT), _state(rows, key)
        changed = any(r[1] == key and r[4] > T_DT for r in rows)
        if not changed:
            assert key not in plan  # nothing happened after T: nothing to do
            continue
        if len(at) > 1:
            assert plan.get(key, (None,))[0] == "conflict"
            continue
        if len(now) > 1 and key not in plan:
            continue  # ambiguous current state that recovery leaves alone
        action = plan.get(key)
        if action is None:
            after = _live(now) if len(now) == 1 else None
        elif action[0] == "restore":
            after = action[1]
        else:
            assert action[0] == "delete"
            after = None
        if len(now) == 1 or action is not None:
            assert after == _live(at), (key, at, now, action)

    noisy = log.unionByName(log.sample(0.5, seed=3)).orderBy(F.rand(11)).repartition(3)
    assert sorted(plan.items()) == sorted((r.key, (r.action, r.version))
                                          for r in R.recovery_plan(noisy, T).collect())
