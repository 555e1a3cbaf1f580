"""Plain-Python restatements of the jobs, used as independent checks.

They read rows one at a time with the standard ``json`` module and ``float()``, so
they follow the documented semantics directly instead of Spark expressions.
Only for small test tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

RULE = (35.0, 40.0, 0.7)
GATE = (60.0, 0.8)
MEASURES = ("temperature", "humidity", "smoke")
_MISSING = object()


def loads_exact(text):
    """json.loads, but refusing the bare NaN/Infinity extensions, like the jobs do."""
    if text is None:
        raise ValueError("null")

    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=bad_constant)


def to_float(value):
    if value is None or isinstance(value, (list, dict)):
        raise TypeError("not a number")
    if isinstance(value, str):
        s = value.strip()
        if re.fullmatch(r"[+-]?(?:nan|inf|infinity)", s, re.IGNORECASE):
            return float(s)
        if not re.fullmatch(r"[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?", s):
            raise ValueError(s)
    return float(value)


def gt(x, lim):
    return not math.isnan(x) and x > lim


def lt(x, lim):
    return not math.isnan(x) and x < lim


def json_text(value):
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def parse_reading(raw):
    """(reading dict, None) or (None, error code) under detection rules."""
    try:
        obj = loads_exact(raw)
    except Exception:
        return None, "invalid_json"
    if not isinstance(obj, dict):
        return None, "not_object"
    out = {}
    for m in MEASURES:
        v = obj.get(m, _MISSING)
        if v is _MISSING:
            out[m] = 0.0
        else:
            try:
                out[m] = to_float(v)
            except Exception:
                return None, "bad_measure"
    ts = obj.get("timestamp", _MISSING)
    out["timestamp"] = "" if ts is _MISSING else (None if ts is None else json_text(ts))
    dev = obj.get("device_id", _MISSING)
    out["device_id"] = "unknown" if dev is _MISSING else (None if dev is None else json_text(dev))
    out["_obj"] = obj
    return out, None


def is_risk(r):
    t, h, s = RULE
    return (gt(r["temperature"], t) and lt(r["humidity"], h)) or gt(r["smoke"], s)


def is_abnormal(r):
    t, s = GATE
    return gt(r["temperature"], t) or gt(r["smoke"], s)


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic_partition"], r["msg_offset"]), r)
    return list(seen.values())


def detect(rows):
    out = {}
    for r in distinct(rows):
        key = (r["topic_partition"], r["msg_offset"])
        rd, err = parse_reading(r["raw"])
        if err:
            out[key] = dict(timestamp=None, device_id=None, temperature=None, humidity=None,
                            smoke=None, is_fire_risk=None, alert_level=None, error=err,
                            original_data=r["raw"])
        else:
            risk = is_risk(rd)
            out[key] = dict(timestamp=rd["timestamp"], device_id=rd["device_id"],
                            temperature=rd["temperature"], humidity=rd["humidity"],
                            smoke=rd["smoke"], is_fire_risk=risk,
                            alert_level="HIGH" if risk else "NORMAL", error=None,
                            original_data=None)
    return out


def strptime_reading(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def ingest_reason(raw):
    """None when ingest stores the message, else the first reject reason."""
    try:
        obj = loads_exact(raw)
    except Exception:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    ts = obj.get("timestamp", _MISSING)
    parsed_ts = None
    if ts is not _MISSING:
        if not isinstance(ts, str):
            return "bad_timestamp", None
        try:
            parsed_ts = strptime_reading(ts)
        except Exception:
            return "bad_timestamp", None
    vals = {}
    for m in MEASURES:
        v = obj.get(m, _MISSING)
        if v is _MISSING:
            vals[m] = 0.0
        else:
            try:
                vals[m] = to_float(v)
            except Exception:
                return "bad_measure", None
    dev = obj.get("device_id", _MISSING)
    if dev is None:
        return "null_device", None
    dev = "unknown" if dev is _MISSING else json_text(dev)
    if len(dev) > 20:
        return "long_device", None
    return None, dict(timestamp=parsed_ts, device_id=dev, **vals)


def stub_reply(smoke):
    """The deterministic stand-in scorer: reply text or None when it raises."""
    try:
        m = round(smoke * 1000) % 10
    except (ValueError, OverflowError):
        return None
    if m == 0:
        return None
    return {1: "{}", 2: '{"confirmed_risk": true}', 3: "[1]"}.get(
        m, '{"confirmed_risk": false, "risk_level": "LOW"}' if m <= 6
        else '{"confirmed_risk": true, "risk_level": "CRITICAL"}')


def empty_like(v):
    return v in ({}, [], None, 0, False, "") and not (isinstance(v, float) and math.isnan(v))
