"""Model scoring: triage of abnormal readings and confirmation of rule hits.

A scorer is any picklable callable ``payload_text -> reply_text | None``. It runs
inside an Arrow-batched pandas UDF on the executors, and only for the rows that
need a call: every other row passes ``None`` through without a call. ``None``
means no reply (the model raised, timed out or answered with an error status).

The scoring UDF is marked non-deterministic so Catalyst never duplicates, reorders
or re-runs it through a filter; jobs de-duplicate records *before* scoring so each
reading is sent once per run.

Reply handling follows the two callers:

* **triage** (fail open): a non-empty object merges in as ``model_prediction`` with
  ``alert_level`` = its ``risk_level`` ('HIGH' if absent); no reply or an empty
  reply ({}, [], null, 0, false, "") falls back to 'HIGH' with ``model_failed``;
  any other reply makes the row an error record.
* **confirmation** (fail closed): an alert is raised only when the reply is a
  non-empty object whose ``confirmed_risk`` is truthy, at its ``risk_level``
  ('HIGH' if absent).
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.jsontext import (
    field,
    is_empty_like,
    is_truthy,
    json_kind_of_text,
    text_of_value,
    with_exact_json,
)

# The UDFs below travel to executors by value, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[str], "str | None"]

ERROR_BAD_REPLY = "bad_reply"


class StandInScorer:
    """Deterministic stand-in for the fire models, for dry runs and tests.

    It reads ``smoke`` from the payload and answers by ``round(smoke * 1000) % 10``:
    0 raises; 1 ``{}``; 2 ``{"confirmed_risk": true}``; 3 ``[1]``;
    4-6 ``{"confirmed_risk": false, "risk_level": "LOW"}``;
    7-9 ``{"confirmed_risk": true, "risk_level": "CRITICAL"}``.
    Rounding is half-to-even; non-finite smoke raises.
    """

    # Replies by the last digit of the rounded smoke reading (0 raises).
    REPLIES = {
        1: "{}",
        2: '{"confirmed_risk": true}',
        3: "[1]",
        4: '{"confirmed_risk": false, "risk_level": "LOW"}',
        5: '{"confirmed_risk": false, "risk_level": "LOW"}',
        6: '{"confirmed_risk": false, "risk_level": "LOW"}',
        7: '{"confirmed_risk": true, "risk_level": "CRITICAL"}',
        8: '{"confirmed_risk": true, "risk_level": "CRITICAL"}',
        9: '{"confirmed_risk": true, "risk_level": "CRITICAL"}',
    }

    def __call__(self, payload: str) -> str | None:
        body = json.loads(payload)
        smoke = body.get("smoke", 0.0)
        digit = round(float(smoke) * 1000) % 10
        if digit == 0:
            raise RuntimeError("stand-in model failure")
        return self.REPLIES[digit]


class HttpScorer:
    """POST the payload to a model endpoint and return the body text.

    ``any_status=False`` (triage) treats a non-200 status as no reply;
    ``any_status=True`` (confirmation) returns the body whatever the status.
    A timeout or connection failure is no reply.
    """

    def __init__(self, url: str, timeout_s: float = 10.0, any_status: bool = False):
        self.url = url
        self.timeout_s = timeout_s
        self.any_status = any_status

    def __call__(self, payload: str) -> str | None:
        req = urllib.request.Request(self.url, data=payload.encode("utf-8"),
                                     headers={"Content-Type": "application/json"}, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                if resp.status != 200 and not self.any_status:
                    return None
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.read().decode("utf-8", "replace") if self.any_status else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None


def _score_series(scorer: Scorer, payloads: pd.Series, concurrency: int) -> pd.Series:
    def one(p):
        if p is None or (isinstance(p, float) and pd.isna(p)):
            return None
        try:
            return scorer(p)
        except Exception:
            return None

    if concurrency > 1:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            return pd.Series(list(pool.map(one, payloads)), index=payloads.index, dtype=object)
    return pd.Series([one(p) for p in payloads], index=payloads.index, dtype=object)


def score(payload: Column, scorer: Scorer, concurrency: int = 1) -> Column:
    """Reply text of ``scorer`` for each non-null ``payload`` (null rows are not sent)."""

    @F.pandas_udf("string")
    def _reply(payloads: pd.Series) -> pd.Series:
        return _score_series(scorer, payloads, concurrency)

    return _reply.asNondeterministic()(payload)


def reply_outcome(reply: Column, parsed: Column) -> tuple[Column, Column]:
    """(outcome, alert level) of a triage reply text and its exact parse.

    outcome is 'model' for a non-empty object, 'fallback' for no reply, unreadable
    text or an empty reply, 'error' for any other value.
    """
    kind = json_kind_of_text(reply, parsed)
    empty = is_empty_like(reply, parsed, kind)
    outcome = (
        F.when(parsed.isNull() | empty, F.lit("fallback"))
        .when(kind == "object", F.lit("model"))
        .otherwise(F.lit("error"))
    )
    risk = field(parsed, "risk_level")
    level = (
        F.when(outcome == "fallback", F.lit("HIGH"))
        .when(outcome == "model", F.when(risk.isNull(), F.lit("HIGH")).otherwise(text_of_value(risk)))
    )
    return outcome, level


def confirmed_level(reply: Column, parsed: Column) -> tuple[Column, Column]:
    """(confirmed flag, level) of a confirmation reply text and its exact parse.

    Confirmed when the reply is a non-empty object whose ``confirmed_risk`` is truthy;
    the level is its ``risk_level`` as given, 'HIGH' if absent, null if null.
    """
    kind = json_kind_of_text(reply, parsed)
    flag = F.coalesce((kind == "object") & is_truthy(field(parsed, "confirmed_risk")), F.lit(False))
    risk = field(parsed, "risk_level")
    level = F.when(risk.isNull(), F.lit("HIGH")).otherwise(text_of_value(risk))
    return flag, F.when(flag, level)


TRIAGE_COLUMNS = [
    "topic_partition", "msg_offset", "timestamp", "device_id", "temperature", "humidity",
    "smoke", "is_abnormal", "alert_level", "model_failed", "model_prediction", "error", "original_data",
]


def merge_triage(rows: DataFrame) -> DataFrame:
    """Turn scored rows into triage results, fallbacks and error records.

    ``rows`` holds the reading columns, ``error`` / ``original_data`` for unreadable
    messages, and ``reply`` (null when scoring gave no reply).
    """
    rows = with_exact_json(rows, "reply", "reply_json")
    outcome, level = reply_outcome(F.col("reply"), F.col("reply_json"))
    df = rows.withColumns({"outcome": F.when(F.col("error").isNull(), outcome), "level": level})
    level = F.col("level")
    failed_reply = F.col("outcome") == "error"
    error = F.coalesce(F.col("error"), F.when(failed_reply, F.lit(ERROR_BAD_REPLY)))
    ok = error.isNull()
    reading = ["timestamp", "device_id", "temperature", "humidity", "smoke"]
    return df.select(
        "topic_partition", "msg_offset",
        *[F.when(ok, F.col(c)).alias(c) for c in reading],
        F.when(ok, F.lit(True)).alias("is_abnormal"),
        F.when(ok, level).alias("alert_level"),
        F.when(ok & (F.col("outcome") == "fallback"), F.lit(True)).alias("model_failed"),
        F.when(ok & (F.col("outcome") == "model"), F.col("reply")).alias("model_prediction"),
        error.alias("error"),
        F.when(~ok, F.coalesce(F.col("original_data"), F.col("raw"))).alias("original_data"),
    )
