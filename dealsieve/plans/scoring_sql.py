"""DuckDB equivalents of the `scoring` jobs that can be expressed in SQL."""

from dealsieve.features import FEATURES
from dealsieve.plans.inputs_sql import (
    COMPANY_LABELS,
    LABELLED_STARTUPS,
    forest_probabilities_sql,
    utc_day,
)
from dealsieve.plans.monitoring_sql import segment_precision_sql
from dealsieve.plans.preparation_sql import DEFAULT_FILLED

_FILLED = (
    f"* REPLACE ({', '.join(f'{DEFAULT_FILLED[name]} AS {name}' for name in FEATURES)})"
)
_IN_BOUNDS = """team_size >= 1 AND least(initial_funding_amount, months_since_founded, burn_rate) >= 0
    AND has_customers IN (0, 1) AND tier1_location IN (0, 1) AND hot_sector IN (0, 1)"""

SCORE_AND_LOG_APPLICANTS = f"""
WITH filled AS MATERIALIZED (SELECT * FROM (SELECT {_FILLED} FROM applicants) WHERE {_IN_BOUNDS})
SELECT application_id, company_id, submitted_at AS ts, sector, location, funding_stage, team_size,
       initial_funding_amount AS initial_funding, (p >= 0.5)::INT AS prediction, round(p, 4) AS probability,
       sector = 'EdTech' OR location = 'Singapore' AS flagged, -1 AS high_traction
FROM filled JOIN {forest_probabilities_sql("filled", "application_id")} USING (application_id)
"""

REPLAY_SEGMENT_PRECISION = f"""
WITH filled AS MATERIALIZED (SELECT * FROM (SELECT {_FILLED} FROM {LABELLED_STARTUPS}) WHERE {_IN_BOUNDS}),
answers AS MATERIALIZED (
    SELECT *, (p >= 0.5)::INT AS prediction
    FROM filled JOIN {forest_probabilities_sql("filled", "startup_id")} USING (startup_id)
)
{segment_precision_sql("answers")}
"""

WEEKLY_SHORTLIST = f"""
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY probability DESC, company_id)::INT AS shortlist_rank,
       company_id, log_id, sector, probability, flagged
FROM (
    SELECT *, date_trunc('week', {utc_day("ts")})::DATE AS week_start FROM prediction_log
    WHERE ts IS NOT NULL AND company_id IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY week_start, company_id ORDER BY ts DESC, log_id DESC) = 1
)
QUALIFY shortlist_rank <= 100
"""

WEEKLY_SHORTLIST_PRECISION = f"""
SELECT week_start, count(*) AS n_listed, count(*) FILTER (label IN (0, 1)) AS n_known,
       count(*) FILTER (label = 1) AS n_hits, n_hits / nullif(n_known, 0) AS shortlist_precision
FROM ({WEEKLY_SHORTLIST}) LEFT JOIN {COMPANY_LABELS} USING (company_id) GROUP BY week_start
"""
