"""Physical-plan checks: no pairing of all rows, no single-task windows over events, Python only where intended,
and filters and column selection pushed into the Parquet scan."""

import contextlib
import io
import os
import re

import pytest

from tests.conftest import data_root

# Jobs whose sequential or per-task logic runs in Python by design.
PYTHON_JOBS = {"feed_samples", "dq_not_null_check", "dq_range_check", "dq_length_check", "dq_zero_check",
               "dq_constant_check", "dq_alarms", "anchored_action_content", "throttle_anchored_last"}
# Unpartitioned windows allowed: over a limited result or over per-slice totals (one row per time slice).
GLOBAL_WINDOW_JOBS = {"top_spenders", "late_data_routing", "late_window_action_counts", "dropped_late_actions"}
PYTHON_OPS = ("MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDTF")


def unpartitioned_windows(plan: str) -> int:
    """Window specs with no partition keys: their first element is a sort key or the frame itself."""
    n = 0
    for m in re.finditer(r"windowspecdefinition\(", plan):
        first = plan[m.end():].split(", ", 1)[0]
        if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC) NULLS", first):
            n += 1
    return n


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_window_detector_sees_global_windows(spark, base):
    from eventide.plans import aggregates, running
    assert unpartitioned_windows(plan_of(aggregates.top_spenders(spark, base))) > 0
    assert unpartitioned_windows(plan_of(running.policy_running_counts(spark, base))) == 0
