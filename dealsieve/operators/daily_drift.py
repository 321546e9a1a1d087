"""Daily drift against a fixed reference distribution, computed from value counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dealsieve.functions.numeric import finite_or_default
from dealsieve.operators.drift import mean_shift, rate_alert
from dealsieve.operators.joins import Lookup
from dealsieve.operators.ordering import with_running_totals
from dealsieve.operators.predictions import MONITORED_MEASURES
from dealsieve.operators.reshape import unpivot_columns
from dealsieve.session import checkpoint, create_local_dataframe

RANGES_SCHEMA = "measure string, low double, n_before bigint, values array<double>, n_upto array<bigint>, total double"
DAILY_DRIFT_SCHEMA = (
    "log_date date, measure string, n_values bigint, day_mean double, reference_mean double,"
    " drift double, ks_statistic double, alert boolean"
)

# Number of ranges the reference's distinct values are split into, and of hash buckets for lookups against each range.
N_RANGES = 256


def value_profile(log_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count `n` of each finite `value` per group and monitored `measure`.

    Profiles are additive across batches. Null and non-finite values map to the value 0 with a count of zero, so a
    measure with no valid values still appears in the output.
    """
    long_df = unpivot_columns(log_df, MONITORED_MEASURES, "double", group_cols)
    by_value = long_df.groupBy(
        *group_cols,
        col("feature").alias("measure"),
        finite_or_default("value", 0.0).alias("value"),
    )
    return by_value.agg(F.count(finite_or_default("value")).alias("n"))


def build_cdf_ranges(profile_df: DataFrame) -> DataFrame:
    """Build each measure's CDF as ranges, each with a lower bound `low`, sorted `values` and cumulative counts."""
    cumulative_df = with_running_totals(
        profile_df.withColumn("place", lit(1)), ["measure"], ["value"], ["n", "place"]
    )
    ranges_df = cumulative_df.groupBy(
        "measure", expr(f"(place_upto - 1) * {N_RANGES} DIV place_total AS number")
    ).agg(
        expr("if(number = 0, double('-inf'), min(value)) AS low"),
        expr("min(n_upto - n) AS n_before"),
        sort_array(collect_list("value")).alias("values"),
        sort_array(collect_list("n_upto")).alias("n_upto"),
        expr("sum(n * value) AS total"),
    )
    return ranges_df.drop("number").sortWithinPartitions("low")


@dataclass(frozen=True)
class Reference:
    """Stored `build_cdf_ranges` output, with precomputed range bounds and the count and sum of each measure."""

    ranges: DataFrame
    lows: Column
    moments: DataFrame

    @classmethod
    def of(cls, ranges_df: DataFrame) -> "Reference":
        """Summarise the ranges once for reuse across comparisons."""
        summary_df = ranges_df.groupBy("measure").agg(
            F.max(array_max("n_upto")).alias("n_reference"),
            F.sum("total").alias("reference_total"),
            sort_array(collect_list("low")).cast("array<string>").alias("lows"),
        )
        rows = summary_df.collect()
        cases = [
            when(col("measure") == row.measure, split(lit(" ".join(row.lows)), " "))
            for row in rows
        ]
        lower_bounds = coalesce(
            *(case.cast("array<double>") for case in cases), array(lit(float("-inf")))
        )
        moments_df = create_local_dataframe(
            ranges_df.sparkSession,
            [row[:-1] for row in rows],
            summary_df.drop("lows").schema,
        )
        return cls(ranges_df, lower_bounds, moments_df)

    def with_counts(self, daily_df: DataFrame) -> DataFrame:
        """Add the counts of reference values less than (`below`) and at most (`upto`) each `value`.

        Each value is located by binary search within its range. The daily values are broadcast when small enough,
        which avoids shuffling the reference.
        """
        lower_bound = get(
            self.lows, _binary_search_count(self.lows, col("value")) - 1
        ).alias("low")
        by_bucket = daily_df.groupBy(
            "measure", lower_bound, pmod(F.hash("value"), lit(N_RANGES))
        )
        queries_df = by_bucket.agg(collect_list(struct("*")).alias("asked"))
        lookup = Lookup.of(queries_df.select("measure", "low", "asked"))
        ranges_df = self.ranges.filter(
            col("low").between(*lookup.table.agg(F.min("low"), F.max("low")).first())
        )

        def add_counts(query: Column, position: Column) -> Column:
            is_exact_match = (
                get("values", position - 1).eqNullSafe(query.value).cast("int")
            )
            n_below, n_upto = (
                coalesce(get("n_upto", end - 1), "n_before")
                for end in (position - is_exact_match, position)
            )
            return query.withField("below", n_below).withField("upto", n_upto)

        positions = transform(
            "asked", lambda query: _binary_search_count(col("values"), query.value)
        )
        matched_df = ranges_df.join(
            broadcast(lookup.table) if lookup.is_small else lookup.table,
            ["measure", "low"],
        )
        unmatched_df = daily_df.join(broadcast(self.moments), "measure", "left_anti")
        return matched_df.select(
            inline(zip_with("asked", positions, add_counts))
        ).unionByName(unmatched_df, allowMissingColumns=True)


def daily_drift(daily_df: DataFrame, reference: Reference) -> DataFrame:
    """Compute each day's mean drift, KS statistic and alert flag from value profiles grouped by `log_date`.

    A day's empirical CDF only changes at its own values, so its maximum distance from the reference CDF occurs at
    or just before one of them. Looking up only those points avoids replicating the reference for every day.
    """
    daily_df = reference.with_counts(
        daily_df.groupBy("log_date", "measure", "value").agg(F.sum("n").alias("n"))
    )
    cumulative_df = with_running_totals(
        checkpoint(daily_df), ["log_date", "measure"], ["value"], ["n"]
    )
    cdf_diffs_sql = ", ".join(
        f"abs(try_divide({daily_count}, n_total) - try_divide({reference_count}, n_reference))"
        for daily_count, reference_count in (
            ("n_upto - n", "below"),
            ("n_upto", "upto"),
        )
    )
    daily_stats_df = (
        cumulative_df.join(broadcast(reference.moments), "measure", "left")
        .groupBy("log_date", *reference.moments.columns)
        .agg(
            F.sum("n").alias("n_values"),
            expr("sum(n * value) AS total"),
            expr(f"max(greatest({cdf_diffs_sql})) AS gap"),
        )
        .selectExpr(
            "*",
            "try_divide(total, n_values) AS day_mean",
            "try_divide(reference_total, n_reference) AS reference_mean",
            "if(measure = 'prediction', total, NULL) AS day_positives",
            "if(measure = 'prediction', reference_total, NULL) AS reference_positives",
        )
    )
    return daily_stats_df.select(
        "log_date",
        "measure",
        "n_values",
        "day_mean",
        "reference_mean",
        mean_shift("day_mean", "reference_mean").alias("drift"),
        col("gap").alias("ks_statistic"),
        rate_alert(
            ("reference_positives", "n_reference"), ("day_positives", "n_values")
        ).alias("alert"),
    )


def _binary_search_count(sorted_values: Column, value: Column) -> Column:
    """Count the elements of `sorted_values` that are at most `value`, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0)), lit(0), advance
    )
