"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, step: float = 0.0) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
            return True
        # A rounded value whose unrounded mean lies on a half may go either
        # way: the two engines add in different orders, which moves the last
        # bit of the mean.  Such values differ by exactly one rounding step.
        return step > 0 and math.isclose(abs(a - b), step, rel_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, steps: dict[str, float] | None = None):
    """Both results hold the same multiset of rows (floats within 1e-9).

    ``steps`` names rounded columns and their rounding step; values there may
    also differ by one step (a tie broken differently after summation).
    """
    steps = steps or {}
    step_of = [steps.get(c, 0.0) for c in columns]
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [
        (a, b) for a, b in zip(left, right)
        if not all(_close(x, y, s) for x, y, s in zip(a, b, step_of))
    ]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
