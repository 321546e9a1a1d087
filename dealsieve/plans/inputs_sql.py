"""DuckDB subqueries over the input tables, shared by the reference queries."""

from dealsieve.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def cells(table: str, columns: tuple[str, ...], sql_type: str) -> str:
    """Build SQL that unpivots `columns` of `table` into `feature` and `value` rows, keeping the original columns."""
    selects = (
        f"SELECT *, '{name}' AS feature, {name}::{sql_type} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def utc_day(timestamp_expr: str) -> str:
    """Build SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def forest_probabilities_sql(table: str, key: str) -> str:
    """Build SQL that traverses every tree to compute the deployed forest's probability `p` per `key` of `table`."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_FEATURES
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN coalesce(r.{name} = n.category, false)::INT"
        for name in CATEGORICAL_FEATURES
    )
    return f"""(
        WITH RECURSIVE tree_nodes AS (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
            FROM forest_trees
        ), walk(id, tree_id, node) AS (
            SELECT {key}, unnest((SELECT list(tree_id) FROM forest_trees)), 0 FROM {table}
            UNION ALL
            SELECT w.id, w.tree_id,
                   if(CASE n.feature {numeric_cases} {categorical_cases} END <= n.threshold, n.left_child, n.right_child)
            FROM walk w JOIN tree_nodes n USING (tree_id, node) JOIN {table} r ON r.{key} = w.id
            WHERE n.feature IS NOT NULL
        )
        SELECT id AS {key}, sum(probability ORDER BY tree_id) / count(*) AS p
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY id
    )"""


def precision_at_k_sql(scores: str, group_cols: str) -> str:
    """Build SQL for the row count, positive rate, top-100 hits and precision at 100 of each group in `scores`."""
    return f"""(
        SELECT {group_cols}, count(*) AS n_rows, avg(true_label) AS base_rate, count(*) FILTER (place <= 100) AS n_top,
               count(*) FILTER (place <= 100 AND true_label = 1) AS n_hits, n_hits / n_top AS precision_at_100
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {group_cols} ORDER BY probability DESC, startup_id) AS place
            FROM {scores}
        )
        GROUP BY {group_cols}
    )"""


def explode_segments_sql(table: str) -> str:
    """Build SQL that unpivots the non-null sectors and locations of `table` into `dimension` and `segment` rows."""
    return f"""(
        SELECT *, feature AS dimension, value AS segment FROM {cells(table, ("sector", "location"), "VARCHAR")}
        WHERE value IS NOT NULL
    )"""


LABELLED_STARTUPS = "(SELECT * FROM startups WHERE high_traction IN (0, 1))"

# SQL expression per numeric feature that imputes null or non-finite values with the labelled startups' median.
MEDIAN_FILLED = {
    name: f"""if(isfinite({name}::DOUBLE), {name}::DOUBLE, coalesce(
        (SELECT median(t.{name}::DOUBLE) FROM {LABELLED_STARTUPS} t WHERE isfinite(t.{name}::DOUBLE)), 0))"""
    for name in NUMERIC_FEATURES
}

EXPORTED_SCORES = "(SELECT DISTINCT * FROM model_scores WHERE isfinite(probability) AND probability BETWEEN 0 AND 1)"
LABELLED_SCORES = f"(SELECT * FROM {EXPORTED_SCORES} WHERE true_label IN (0, 1))"
VALIDATION_SCORES = f"(SELECT * FROM {LABELLED_SCORES} WHERE split = 'val')"

LOGGED_PREDICTIONS = "(SELECT * FROM prediction_log WHERE prediction IS NOT NULL AND isfinite(probability))"
LOG_HALVES = f"""(
    SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, log_id) AS time_rank,
           time_rank <= count(*) OVER () // 2 AS in_reference
    FROM {LOGGED_PREDICTIONS}
)"""

COMPANY_LABELS = """(
    SELECT *, CASE WHEN NOT team_grew OR NOT has_revenue OR NOT has_mrr THEN 0
                   WHEN team_grew AND has_revenue AND has_mrr THEN 1 ELSE -1 END AS label
    FROM (
        SELECT *, if(team_size_at_pitch >= 1, team_size_now >= 1.25::DOUBLE * team_size_at_pitch, NULL) AS team_grew,
               if(isfinite(revenue), revenue >= 500000, NULL) AS has_revenue,
               if(isfinite(mrr), mrr >= 25000, NULL) AS has_mrr,
               count(DISTINCT report_id) OVER (PARTITION BY company_id) AS n_reports
        FROM outcomes
        QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY reported_at DESC, report_id DESC) = 1
    )
)"""
