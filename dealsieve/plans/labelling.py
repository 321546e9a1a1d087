"""Merge reported outcomes into a stored prediction log."""

from pyspark.sql import DataFrame

from dealsieve.features import LABEL
from dealsieve.operators.outcomes import build_outcome_lookup, with_outcomes
from dealsieve.sources.output import Output
from dealsieve.sources.revisions import INCOMPLETE_REVISION, revising, revision
from dealsieve.sources.stored import KeyedTable

MERGED_COLUMNS = ("log_id", "company_id", "ts", "prediction", LABEL, "label_change")


def merge_labels(
    log_table: KeyedTable, reports: DataFrame, output: Output
) -> DataFrame:
    """Label each row of `log_table` with its company's outcome, and return all rows with their `label_change`.

    Outcomes are looked up by company while the changed weekly partitions are rewritten, avoiding a self-join of
    the log. Changes are recorded before they are applied, so none are lost if the job is interrupted.
    """
    outcome_lookup = build_outcome_lookup(reports)
    merged = output.table(
        "merged_labels",
        with_outcomes(log_table.read(), outcome_lookup).select(
            *MERGED_COLUMNS, "report_id"
        ),
    )
    changes = merged.filter("label_change <> 'kept'")
    output.append_new("label_changes", changes, ["report_id", "log_id"])
    if (
        not changes.isEmpty()
        or revision(log_table.spark, log_table.path) == INCOMPLETE_REVISION
    ):
        with revising(log_table.spark, log_table.path):
            relabelled = with_outcomes(
                log_table.read_partitions_of(changes), outcome_lookup
            )
            log_table.rewrite_partitions(
                relabelled, regroup=not outcome_lookup.is_small
            )
    return merged.select(*MERGED_COLUMNS)
