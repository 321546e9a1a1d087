"""DuckDB reference queries for the `audits` jobs."""

from dealsieve.features import CATEGORICAL_FEATURES
from dealsieve.plans.inputs_sql import (
    LABELLED_STARTUPS,
    MEDIAN_FILLED,
    VALIDATION_SCORES,
    forest_probabilities_sql,
    explode_segments_sql,
    precision_at_k_sql,
)

_SCORES = f"(SELECT * FROM {VALIDATION_SCORES} JOIN startups USING (startup_id))"

SEGMENT_PRECISION_AT_K = f"""
SELECT model_name, dimension, segment, n_rows AS sample_count, precision_at_100,
       10 * n_hits >= 3 * n_top AS passes_floor
FROM {precision_at_k_sql(explode_segments_sql(_SCORES), "model_name, dimension, segment")} WHERE n_rows >= 10
"""

SEGMENT_DISPERSION = f"""
SELECT model_name, dimension, count(*) AS n_segments, avg(p) AS mean_precision, stddev_pop(p) AS std_deviation,
       min(p) AS min_precision, max(p) AS max_precision, max(p) - min(p) AS precision_range,
       100 * std_deviation / nullif(mean_precision, 0) AS cv_pct, min(p) >= 0.30 AS passes_floor,
       coalesce(cv_pct < 15, false) AS passes_variance, passes_floor AND passes_variance AS is_fair
FROM (SELECT model_name, dimension, precision_at_100 AS p FROM ({SEGMENT_PRECISION_AT_K}))
GROUP BY model_name, dimension
"""

TIER_GAP = f"""
WITH tiers AS {precision_at_k_sql(_SCORES, "model_name, tier1_location")}
SELECT model_name, coalesce(a.n_rows, 0) AS n_tier1, coalesce(b.n_rows, 0) AS n_other,
       a.precision_at_100 AS tier1_precision, b.precision_at_100 AS other_precision,
       tier1_precision - other_precision AS gap,
       100 * abs(a.n_hits * b.n_top - b.n_hits * a.n_top) < 5 * a.n_top * b.n_top AS no_material_bias,
       100 * abs(a.n_hits * b.n_top - b.n_hits * a.n_top) < 15 * a.n_top * b.n_top AS within_limit
FROM (FROM tiers WHERE tier1_location = 1) a FULL JOIN (FROM tiers WHERE tier1_location = 0) b USING (model_name)
"""

CROSS_SEGMENT_PRECISION = f"""
SELECT model_name, sector, tier1_location, n_rows AS sample_count, precision_at_100,
       10 * n_hits >= 3 * n_top AS passes_floor
FROM {precision_at_k_sql(_SCORES, "model_name, sector, tier1_location")}
WHERE n_rows >= 10 AND sector IS NOT NULL AND tier1_location IN (0, 1)
"""

REVIEW_FLAGS_FROM_AUDIT = f"""
WITH failing AS (SELECT * FROM ({SEGMENT_PRECISION_AT_K}) WHERE model_name = 'random_forest' AND NOT passes_floor)
SELECT *, sector_flagged OR location_flagged AS flagged_for_review
FROM (
    SELECT application_id, EXISTS (FROM failing WHERE dimension = 'sector' AND segment = sector) AS sector_flagged,
           EXISTS (FROM failing WHERE dimension = 'location' AND segment = location) AS location_flagged
    FROM applicants
)
"""

_DEPLOYED_SCORES = f"""
filled AS MATERIALIZED (
    SELECT startup_id, {", ".join(CATEGORICAL_FEATURES)}, {", ".join(f"{sql} AS {name}" for name, sql in MEDIAN_FILLED.items())}
    FROM {LABELLED_STARTUPS}
), scores AS MATERIALIZED (
    SELECT startup_id, sector, location, tier1_location, 'all' AS everyone, high_traction AS true_label,
           p AS probability
    FROM startups JOIN {forest_probabilities_sql("filled", "startup_id")} USING (startup_id)
), judged AS (
    SELECT * FROM {precision_at_k_sql(explode_segments_sql("scores"), "dimension, segment")} WHERE n_rows >= 10
)"""

DEPLOYED_SEGMENT_PRECISION = f"""
WITH {_DEPLOYED_SCORES}
SELECT if(dimension = 'sector', 'Sector', 'Location') AS category, segment AS name, precision_at_100,
       n_rows AS sample_count
FROM judged
"""

_DISPERSION_AGGREGATES = """avg(precision_at_100), stddev_pop(precision_at_100), min(precision_at_100), max(precision_at_100),
    min(precision_at_100) >= 0.30, stddev_pop(precision_at_100) < 0.15 * avg(precision_at_100)"""

AUDIT_DEPLOYED_MODEL = f"""
WITH {_DEPLOYED_SCORES}, tiers AS {precision_at_k_sql("scores", "everyone, tier1_location")}
SELECT 'Overall' AS dimension, max(precision_at_100) AS mean_precision, NULL AS std_deviation, NULL AS min_precision,
       NULL AS max_precision, mean_precision >= 0.30 AS passes_floor, true AS passes_variance
FROM {precision_at_k_sql("scores", "everyone")}
UNION ALL SELECT 'By Sector', {_DISPERSION_AGGREGATES} FROM judged WHERE dimension = 'sector'
UNION ALL SELECT 'By Location', {_DISPERSION_AGGREGATES} FROM judged WHERE dimension = 'location'
UNION ALL
SELECT 'Tier-1 vs Non-Tier-1', NULL, NULL, min(least(a.precision_at_100, b.precision_at_100)) AS weaker,
       max(greatest(a.precision_at_100, b.precision_at_100)), weaker >= 0.30,
       bool_and(100 * abs(a.n_hits * b.n_top - b.n_hits * a.n_top) < 15 * a.n_top * b.n_top)
FROM (FROM tiers WHERE tier1_location = 1) a JOIN (FROM tiers WHERE tier1_location = 0) b USING (everyone)
"""
