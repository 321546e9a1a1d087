"""DuckDB SQL equivalent of the final result of the streaming job in `outcomes`."""

from dealsieve.plans.inputs_sql import COMPANY_LABELS

STREAM_OUTCOME_UPSERT = f"SELECT company_id, report_id, reported_at, label AS high_traction FROM {COMPANY_LABELS}"
