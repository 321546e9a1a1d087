"""DuckDB equivalents of the `profiling` jobs."""

from dealsieve.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from dealsieve.plans.inputs_sql import LABELLED_STARTUPS, explode_segments_sql

_COLUMN_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', {ordinal}, '{role}', count(*), count(*) FILTER ({name} IS NULL OR {is_nan}) FROM startups"
    for ordinal, (name, role, is_nan) in enumerate(
        [
            *((name, "category", "false") for name in CATEGORICAL_FEATURES),
            *((name, "number", f"isnan({name}::DOUBLE)") for name in NUMERIC_FEATURES),
            ("high_traction", "label", "false"),
        ],
        1,
    )
)

COLUMN_MISSING_REPORT = f"""
SELECT column_name, ordinal, column_role, n_rows - n_missing AS n_present, n_missing,
       n_missing / nullif(n_rows, 0) AS missing_share
FROM ({_COLUMN_MISSING_COUNTS}) gaps(column_name, ordinal, column_role, n_rows, n_missing)
"""

LOAD_PROFILE = f"""
SELECT n_rows, 23 AS n_columns, n_positive, n_negative,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_rate,
       n_negative / nullif(n_positive, 0) AS imbalance_ratio,
       missing_cells, 100 * missing_cells / nullif(23 * n_rows, 0) AS missing_pct
FROM (
    SELECT count(*) AS n_rows, count(*) FILTER (high_traction = 1) AS n_positive,
           count(*) FILTER (high_traction = 0) AS n_negative,
           (SELECT sum(n_missing)::BIGINT FROM ({COLUMN_MISSING_REPORT})) AS missing_cells
    FROM startups
)
"""

STAGE_REPORT = f"""
SELECT funding_stage, stage_index, count(startup_id) AS n_rows,
       count(*) FILTER (high_traction IN (0, 1)) AS n_labelled,
       avg(high_traction) FILTER (high_traction IN (0, 1)) AS success_rate,
       median(initial_funding_amount) FILTER (isfinite(initial_funding_amount)) AS median_funding,
       (SELECT avg(t.high_traction) FROM {LABELLED_STARTUPS} t) AS overall_rate
FROM stage_ranges LEFT JOIN startups USING (funding_stage)
GROUP BY funding_stage, stage_index
"""

SUCCESS_AGGREGATES = """count(*) AS n_rows, count(*) FILTER (high_traction = 1) AS n_positive,
    avg(high_traction) AS success_rate"""

SUCCESS_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, {SUCCESS_AGGREGATES} FROM {explode_segments_sql(LABELLED_STARTUPS)} GROUP BY dimension, segment
UNION ALL
SELECT 'overall', 'all', {SUCCESS_AGGREGATES} FROM {LABELLED_STARTUPS}
"""

_TIER_AGGREGATES = """count(x) FILTER (tier = 1) AS n_tier1, count(x) FILTER (tier = 0) AS n_other,
    avg(x) FILTER (tier = 1) AS tier1_mean, avg(x) FILTER (tier = 0) AS other_mean"""

TIER1_LIFT = f"""
SELECT *, tier1_mean - other_mean AS difference, 100 * (tier1_mean / nullif(other_mean, 0) - 1) AS difference_pct
FROM (
    SELECT 'initial_funding_amount' AS measure, {_TIER_AGGREGATES}
    FROM (SELECT tier1_location AS tier, initial_funding_amount AS x FROM startups) WHERE isfinite(x)
    UNION ALL
    SELECT 'high_traction', {_TIER_AGGREGATES}
    FROM (SELECT tier1_location AS tier, high_traction AS x FROM {LABELLED_STARTUPS})
)
"""

HEURISTIC_BASELINE = f"""
SELECT count(*) AS n_labelled, count(*) FILTER (picked) AS n_picked,
       count(*) FILTER (picked AND high_traction = 1) AS n_hits, n_hits / nullif(n_picked, 0) AS pick_precision,
       avg(high_traction) AS base_rate, 100 * (pick_precision - base_rate) / nullif(base_rate, 0) AS lift_pct
FROM (
    SELECT high_traction,
           funding_stage = 'Series A' AND isfinite(initial_funding_amount) AND initial_funding_amount > 2e6 AS picked
    FROM {LABELLED_STARTUPS}
)
"""
