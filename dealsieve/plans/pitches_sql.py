"""DuckDB equivalents of the `pitches` jobs that can be expressed in SQL."""

from dealsieve.plans.inputs_sql import cells
from dealsieve.plans.profiling_sql import SUCCESS_AGGREGATES

_PITCHES = """(
    SELECT *, initial_funding_amount / nullif(team_size, 0) AS capital_efficiency,
           coalesce(location IN ('Silicon Valley', 'NYC', 'Boston'), false)::INT AS tier1_location,
           coalesce(sector IN ('AI', 'Fintech'), false)::INT AS hot_sector, (min_funding + max_funding) / 2 AS mid
    FROM (
        SELECT * REPLACE (if(isfinite(initial_funding_amount), initial_funding_amount, NULL) AS initial_funding_amount)
        FROM pitches
    ) LEFT JOIN stage_ranges USING (funding_stage)
)"""

BUILD_PITCH_DATASET = f"""
SELECT pitch_id, funding_stage, sector, location, initial_funding_amount, team_size, months_since_founded,
       capital_efficiency, tier1_location, hot_sector,
       if(mid <> 0, if(abs(initial_funding_amount - mid) / mid < 0.5, 1, 0), NULL) AS stage_funding_match,
       (stage_index + 1) / (nullif(months_since_founded, 0) / 12) AS progression_speed, high_traction
FROM {_PITCHES}
"""

PITCH_SUCCESS_BY_TRAIT = f"""
WITH dataset AS (SELECT * FROM ({BUILD_PITCH_DATASET}) WHERE high_traction IN (0, 1))
SELECT feature AS dimension, value AS segment, {SUCCESS_AGGREGATES}
FROM {cells("dataset", ("funding_stage", "tier1_location", "hot_sector", "stage_funding_match"), "VARCHAR")}
WHERE value IS NOT NULL GROUP BY feature, value
UNION ALL
SELECT 'overall', 'all', {SUCCESS_AGGREGATES} FROM dataset
"""

VALUE_COUNTS = f"""
SELECT feature AS column_name, value AS category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS frequency_rank
FROM {cells("pitches", ("sector", "location", "funding_stage", "high_traction"), "VARCHAR")}
WHERE value IS NOT NULL GROUP BY feature, value
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(x) AS n_values, avg(x) AS mean_value, median(x) AS median_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM {_PITCHES})"""
    for name in (
        "initial_funding_amount",
        "team_size",
        "months_since_founded",
        "capital_efficiency",
    )
)

DATASET_QUALITY_RULES = f"""
WITH measured AS (
    SELECT avg(high_traction) AS class_balance,
           (SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM pitches WHERE sector IS NOT NULL GROUP BY sector))
               AS sector_constraint,
           greatest(abs(10 * count(*) FILTER (funding_stage = 'Pre-seed') - 3 * count(funding_stage)),
                    abs(10 * count(*) FILTER (funding_stage = 'Seed') - 5 * count(funding_stage)),
                    abs(10 * count(*) FILTER (funding_stage = 'Series A') - 2 * count(funding_stage)))
               / nullif(10 * count(funding_stage), 0) AS stage_distribution,
           median(funding) FILTER (funding_stage = 'Series A') - median(funding) FILTER (funding_stage = 'Seed')
               AS funding_stage_correlation,
           avg(funding) FILTER (tier1_location = 1) - avg(funding) FILTER (tier1_location = 0)
               AS tier1_funding_correlation,
           count(*) - count(*) FILTER (funding BETWEEN 100 AND 5000) AS funding_range,
           count(*) FILTER (team_size < 2 OR team_size > 20) AS team_size_range,
           count(*) FILTER (months_since_founded < 3 OR months_since_founded > 36) AS months_range,
           4 * count(*) - count(funding_stage) - count(sector) - count(location) - count(high_traction)
               AS no_missing_critical,
           (count(*) - least(count(funding), count(team_size), count(months_since_founded))) / nullif(count(*), 0)
               AS missing_values_controlled
    FROM (SELECT *, initial_funding_amount AS funding FROM {_PITCHES})
)
SELECT rule_name, observed, coalesce(CASE
           WHEN rule_name = 'class_balance' THEN observed BETWEEN 0.13 AND 0.17
           WHEN rule_name = 'sector_constraint' THEN observed <= 0.25
           WHEN rule_name = 'stage_distribution' THEN observed <= 0.05
           WHEN rule_name = 'missing_values_controlled' THEN observed <= 0.06
           WHEN rule_name LIKE '%correlation' THEN observed > 0
           ELSE observed = 0 END, false) AS passed
FROM (SELECT COLUMNS(*)::DOUBLE FROM measured) UNPIVOT INCLUDE NULLS (observed FOR rule_name IN (COLUMNS(*)))
"""

EFFICIENCY_PERCENTILE = f"""
SELECT *, coalesce(efficiency_percentile > 0.70, false) AS top_30
FROM (
    SELECT pitch_id, capital_efficiency,
           avg(if(capital_efficiency IS NULL, NULL, place)) OVER (PARTITION BY capital_efficiency)
               / count(capital_efficiency) OVER () AS efficiency_percentile
    FROM (SELECT *, row_number() OVER (ORDER BY capital_efficiency NULLS LAST) AS place FROM {_PITCHES})
)
"""

LIFT_SCORE = f"""
SELECT pitch_id, greatest(1, least(50,
           3 + CASE funding_stage WHEN 'Seed' THEN 4 WHEN 'Series A' THEN 12 ELSE 0 END + 8 * tier1_location
           + 6 * hot_sector + if(initial_funding_amount > mid, 5, 0) + if(top_30, 4, 0)
           + if(months_since_founded > 18, 3, 0))) / 100 AS lift_score
FROM {_PITCHES} JOIN ({EFFICIENCY_PERCENTILE}) USING (pitch_id)
"""

FUNDING_RANGE_POSITION = f"""
SELECT pitch_id,
       if(initial_funding_amount + mid IS NULL, NULL, least(greatest(initial_funding_amount, min_funding), max_funding))
           AS clipped_funding,
       clipped_funding <> initial_funding_amount AS was_clipped,
       (clipped_funding - min_funding) / nullif(max_funding - min_funding, 0) AS range_position,
       range_position > 0.7 AS top_funded
FROM {_PITCHES}
"""

PITCH_FUNDING_CHECKS = f"""
WITH lines AS (
    SELECT segment, statistic, count(initial_funding_amount) AS n_values,
           if(statistic = 'mean', avg(initial_funding_amount), median(initial_funding_amount)) AS funding
    FROM (
        VALUES ('Pre-seed', 'median'), ('Seed', 'median'), ('Series A', 'median'), ('tier1', 'mean'), ('other', 'mean')
    ) AS segments(segment, statistic)
    LEFT JOIN {_PITCHES} ON segment = if(statistic = 'mean', if(tier1_location = 1, 'tier1', 'other'), funding_stage)
    GROUP BY segment, statistic
), compared AS (
    SELECT *, if(segment = 'tier1', (SELECT funding FROM lines WHERE segment = 'other'), NULL) AS base FROM lines
)
SELECT * EXCLUDE (base), funding - base AS difference, 100 * (funding / nullif(base, 0) - 1) AS difference_pct
FROM compared
"""
