"""DuckDB equivalents of the `preparation` jobs that can be expressed in SQL."""

from dealsieve.features import (
    CATEGORICAL_FEATURES,
    DEFAULTS,
    FEATURES,
    INTEGER_FEATURES,
    NUMERIC_FEATURES,
)
from dealsieve.plans.inputs_sql import LABELLED_STARTUPS, MEDIAN_FILLED, cells

CLASS_WEIGHTS = f"""
SELECT startup_id, high_traction,
       count(*) OVER () / (count(DISTINCT high_traction) OVER () * count(*) OVER (PARTITION BY high_traction))
           AS class_weight
FROM {LABELLED_STARTUPS}
"""

DEFAULT_FILLED = {
    **{name: f"coalesce({name}, '{DEFAULTS[name]}')" for name in CATEGORICAL_FEATURES},
    **{
        name: f"if(isfinite({name}), {name}, {DEFAULTS[name]})"
        for name in NUMERIC_FEATURES
    },
    **{
        name: f"coalesce(try_cast(trunc({name}) AS INT), {DEFAULTS[name]})"
        for name in INTEGER_FEATURES
    },
}

FILL_DEFAULTS = f"""
SELECT application_id, {", ".join(f"{DEFAULT_FILLED[name]} AS {name}" for name in FEATURES)} FROM applicants
"""

FIT_MEDIANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(x) AS n_values, count(*) - count(x) AS n_missing, median(x) AS median_value
        FROM (SELECT if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM {LABELLED_STARTUPS})"""
    for name in NUMERIC_FEATURES
)

IMPUTE_MEDIANS = f"""
SELECT application_id, {", ".join(f"{MEDIAN_FILLED[name]} AS {name}" for name in NUMERIC_FEATURES)},
       {" + ".join(f"if(isfinite(applicants.{name}), 0, 1)" for name in NUMERIC_FEATURES)} AS n_filled
FROM applicants
"""

FIT_FEATURE_LAYOUT = f"""
SELECT (row_number() OVER (ORDER BY list_position({[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]}, feature), category) - 1)::INT
           AS input_index,
       if(category IS NULL, feature, feature || '_' || category) AS input_name, feature, category, n_rows
FROM (
    SELECT feature, value AS category, count(*) AS n_rows FROM {cells(LABELLED_STARTUPS, CATEGORICAL_FEATURES, "VARCHAR")}
    WHERE value IS NOT NULL GROUP BY feature, value
    UNION ALL
    SELECT feature, NULL, n_values FROM ({FIT_MEDIANS})
)
"""

_CATEGORY_LEVELS = {
    name: f"""(SELECT coalesce(list(DISTINCT t.{name} ORDER BY t.{name}), []) FROM {LABELLED_STARTUPS} t
        WHERE t.{name} IS NOT NULL) AS {name}_levels"""
    for name in CATEGORICAL_FEATURES
}

ENCODE_WITH_FITTED_LAYOUT = f"""
SELECT application_id,
       numbers || {" || ".join(f"[if(level = {name}, 1, 0)::DOUBLE FOR level IN {name}_levels]" for name in _CATEGORY_LEVELS)}
           AS inputs,
       {" + ".join(f"if(NOT list_contains({name}_levels, {name}), 1, 0)" for name in _CATEGORY_LEVELS)} AS n_unseen
FROM (SELECT *, [{", ".join(MEDIAN_FILLED.values())}] AS numbers, {", ".join(_CATEGORY_LEVELS.values())} FROM applicants)
"""
