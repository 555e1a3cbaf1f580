"""Fragments of DuckDB SQL shared by the reference statements of the jobs.

The reference statements restate what a job returns directly (range joins, as-of
joins, window functions) rather than through the scalable plans the Spark jobs use;
the tests compare the two on small tables registered as views under their names.
"""

from __future__ import annotations

# Series identity: metric plus its non-empty labels sorted by name, as text.
SERIES = (
    "metric || '{' || array_to_string(list_transform(list_sort(list_filter(labels, "
    "lambda l: l.value IS NOT NULL AND l.value <> '')), lambda l: l.name || '=\"' || l.value || '\"'), ',') || '}'"
)
LABELS = (
    "'{' || array_to_string(list_transform(list_sort(list_filter(labels, "
    "lambda l: l.value IS NOT NULL AND l.value <> '')), lambda l: l.name || '=\"' || l.value || '\"'), ',') || '}'"
)

# NaN test that also catches NaNs with a payload (scrapers mark stale series with one).
NAN = "(isnan(value) OR lower(CAST(value AS VARCHAR)) = 'nan')"

# Evaluation grid: 2023-12-31 16:00:00 UTC every 60 s up to 2024-01-31 16:00:00 UTC.
GRID_START_US = 1704038400 * 1_000_000
GRID_STEPS = 44641
STEP_US = 60 * 1_000_000
LOOKBACK_US = 300 * 1_000_000
GRID_END_US = GRID_START_US + (GRID_STEPS - 1) * STEP_US


def label(name: str) -> str:
    return (f"(list_filter(labels, lambda l: l.name = '{name}' AND l.value IS NOT NULL "
            f"AND l.value <> '')[1]).value")


# Newest sample at each step per series, as a reusable CTE body over samples `s`.
def at_steps(source: str) -> str:
    return f"""
  span AS (SELECT series, min(t) AS t0, max(t) AS t1 FROM {source} GROUP BY ALL),
  grid AS (
    SELECT series, {GRID_START_US} + k * {STEP_US} AS step_us
    FROM span, range({GRID_STEPS}) r(k)
    WHERE {GRID_START_US} + k * {STEP_US} BETWEEN t0 AND t1 + {LOOKBACK_US}
  ),
  newest AS (
    SELECT g.series, g.step_us, x.t, x.value
    FROM grid g ASOF JOIN {source} x ON g.series = x.series AND g.step_us >= x.t
  ),
  at_steps AS (
    SELECT series, step_us, value FROM newest
    WHERE t > step_us - {LOOKBACK_US} AND NOT {NAN}
  )"""


def nan(col: str) -> str:
    return f"(isnan({col}) OR lower(CAST({col} AS VARCHAR)) = 'nan')"
