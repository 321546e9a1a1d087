"""DuckDB SQL equivalents of the final results of the streaming jobs in `predictions`."""

from dealsieve.plans.inputs_sql import LOGGED_PREDICTIONS, cells, utc_day
from dealsieve.plans.monitoring_sql import LIVE_SEGMENT_PRECISION
from dealsieve.plans.scoring_sql import WEEKLY_SHORTLIST

_DATED_PREDICTIONS = f"(SELECT *, {utc_day('ts')} AS log_date FROM {LOGGED_PREDICTIONS} WHERE ts IS NOT NULL)"
_RATE_AGGREGATES = """avg((prediction = 1)::INT) AS positive_rate, avg(probability) AS mean_probability,
    avg(initial_funding) FILTER (isfinite(initial_funding)) AS mean_initial_funding, avg(team_size) AS mean_team_size"""

# Assumes the log is processed in a single batch, so there is no late data.
STREAM_DAILY_RATES = f"""
SELECT log_date, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_positive, {_RATE_AGGREGATES}
FROM {_DATED_PREDICTIONS} GROUP BY log_date QUALIFY log_date + 2 <= max(log_date) OVER ()
"""

STREAM_SLIDING_RATES = f"""
SELECT window_start, sector, count(*) AS n_rows, {_RATE_AGGREGATES}
FROM (SELECT *, log_date - unnest(range(7))::INT AS window_start FROM {_DATED_PREDICTIONS} WHERE sector IS NOT NULL)
GROUP BY window_start, sector
"""

STREAM_SEGMENT_PRECISION = LIVE_SEGMENT_PRECISION

STREAM_WEEKLY_SHORTLIST = (
    f"SELECT * EXCLUDE (sector, flagged) FROM ({WEEKLY_SHORTLIST})"
)

STREAM_DRIFT_ALERTS = f"""
WITH answers AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, log_id) <= count(*) OVER () // 2 AS in_reference FROM {_DATED_PREDICTIONS}
), measured AS MATERIALIZED (
    SELECT log_date, in_reference, feature AS measure, if(isfinite(value), value, NULL) AS x
    FROM {cells("answers", ("prediction", "probability", "initial_funding", "team_size"), "DOUBLE")}
), paired AS (
    SELECT log_date, measure, x, count(x) AS a, 0 AS b FROM measured GROUP BY log_date, measure, x
    UNION ALL
    SELECT log_date, measure, x, 0, b FROM (SELECT DISTINCT log_date, measure FROM measured)
    JOIN (SELECT measure, x, count(x) AS b FROM measured WHERE in_reference GROUP BY measure, x) USING (measure)
)
SELECT log_date, measure, sum(a)::BIGINT AS n_values, sum(a * x) / nullif(sum(a), 0) AS day_mean,
       sum(b * x) / nullif(sum(b), 0) AS reference_mean,
       100 * abs(day_mean - reference_mean) / if(measure = 'prediction', 1, abs(reference_mean) + 1e-9) AS drift,
       max(gap) AS ks_statistic,
       if(measure = 'prediction' AND drift IS NOT NULL,
          10 * abs(sum(a * x) * sum(b) - sum(b * x) * sum(a)) > sum(a) * sum(b), NULL) AS alert
FROM (
    SELECT *, abs(sum(a) OVER upward / nullif(sum(a) OVER whole, 0) - sum(b) OVER upward / nullif(sum(b) OVER whole, 0))
              AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY log_date, measure), upward AS (PARTITION BY log_date, measure ORDER BY x)
)
GROUP BY log_date, measure
"""
