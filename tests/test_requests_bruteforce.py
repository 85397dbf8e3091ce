"""parse_requests agrees with a plain-Python reading of the validation rules on every stored request."""

from __future__ import annotations

import json
import math
import re

from shelfsight.jobs.requests import parse_requests

INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
MISSING = object()


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and INTEGER.match(v):
        n = int(v.strip())
        return n if -2**63 <= n < 2**63 else None
    return None


def _number(v):
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return (float(v), True) if math.isfinite(float(v)) else (None, False)
    if isinstance(v, str) and DECIMAL.match(v):
        x = float(v.strip())
        return (x, True) if math.isfinite(x) else (None, False)
    return None, False


def expected(body: str):
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for name in ("store_id", "item_id"):
        value = _integer(obj.get(name))
        if value is None:
            return name, None
        out[name] = value
    if not isinstance(obj.get("date"), str):
        return "date", None
    out["date"] = obj["date"]
    for name in ("sales_lag_1", "sales_rmean_7", "days_of_cover", "price"):
        raw = obj.get(name, MISSING)
        if raw is MISSING or raw is None:
            out[name] = None
            continue
        value, ok = _number(raw)
        if not ok:
            return name, None
        out[name] = value
    promo = obj.get("on_promotion", MISSING)
    out["on_promotion"] = 0 if promo is MISSING else _integer(promo)
    if out["on_promotion"] is None:
        return "on_promotion", None
    return None, out


def test_parse_requests_matches_plain_python(spark, sf001):
    got = parse_requests(spark, sf001).collect()
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{sf001}/score_requests.parquet").collect()}
    assert len(got) == spark.read.parquet(f"{sf001}/score_requests.parquet").count()
    for r in got:
        reason, values = expected(bodies[r.request_id])
        assert r.reason == reason, (r.request_id, bodies[r.request_id], r.reason, reason)
        assert r.valid == (reason is None)
        if values:
            for name, value in values.items():
                actual = getattr(r, name)
                if isinstance(value, float):
                    assert actual is not None and abs(actual - value) <= 1e-9 * max(1, abs(value)), name
                else:
                    assert actual == value, (name, actual, value)
