"""Decision rules that produce the predicted label, confidence band and review flag shown to analysts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from dealsieve.functions.numeric import ColumnOrName, as_column
from dealsieve.policy import CONFIDENCE_BANDS, DECISION_THRESHOLD, REVIEW_SEGMENTS


def predict_label(
    probability: ColumnOrName, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (as_column(probability) >= threshold).cast("int")


def confidence_band(
    probability: ColumnOrName, bands: Mapping[str, float] = CONFIDENCE_BANDS
) -> Column:
    """Return the name of the first band whose lower bound is at or below the probability."""
    return coalesce(
        *(when(as_column(probability) >= bound, name) for name, bound in bands.items())
    )


def needs_review(segments: Mapping[str, Sequence[str]] = REVIEW_SEGMENTS) -> Column:
    """Return whether any column in `segments` matches one of its listed values. Never null."""
    conditions = (col(name).isin(*values) for name, values in segments.items())
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))
