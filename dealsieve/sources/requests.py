"""Parse the JSON bodies of scoring requests into typed features and per-request validation errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, size, substring_index, when

from dealsieve.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    INTEGER_FEATURES,
    NUMERIC_FEATURES,
    REQUEST_BOUNDS,
)
from dealsieve.operators.reshape import with_pushdown_barrier

MALFORMED_BODY_REASON = "body:malformed"
JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*+)(\.\d++)?([eE][+-]?\d++)?\z"
STRING_START_PATTERN = r'"(?:[^"\\]++|\\.)*+'
STRING_REST_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Validate requests and deduplicate by id, adding the 22 features parsed from `body`, `reasons` and `is_valid`.

    `reasons` is [`body:malformed`] if the body is not a single well-formed JSON object. Otherwise it lists, in
    feature order, `<feature>:missing`, `<feature>:type` or `<feature>:range` for each invalid feature.
    All numbers are doubles, since JSON integers are unbounded.
    `body` is retained only for invalid requests, which keeps the deduplication shuffle small.
    """
    parsed_df = _with_parsed_fields(requests_df)
    string_exprs = (
        f"{_variant_to_string_sql(f'_members.{name}')} AS {name}"
        for name in CATEGORICAL_FEATURES
    )
    typed_df = parsed_df.selectExpr(
        "*", *string_exprs, *(f"_members.{name}" for name in NUMERIC_FEATURES)
    )
    errors_sql = ", ".join(_validation_error_sql(name) for name in FEATURES)
    reasons = expr(
        f"if(_members IS NULL, array('{MALFORMED_BODY_REASON}'), array_compact(array({errors_sql})))"
    )
    with_reasons_df = with_pushdown_barrier(typed_df, "reasons", reasons)
    is_valid = size("reasons") == 0
    validated_df = with_reasons_df.withColumns(
        {"is_valid": is_valid, "body": when(~is_valid, col("body"))}
    )
    return validated_df.drop("_members").dropDuplicates(["request_id"])


def accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests with their typed features."""
    return validated_df.filter("is_valid").selectExpr(
        "request_id", "received_at", *FEATURES
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with `body`, `reasons` and `verdict` (`malformed` or the first invalid feature)."""
    first_reason = get("reasons", 0)
    verdict = when(first_reason == MALFORMED_BODY_REASON, "malformed").otherwise(
        substring_index(first_reason, ":", 1)
    )
    rejected_df = validated_df.filter("NOT is_valid")
    return rejected_df.select(
        "request_id", "received_at", "body", "reasons", verdict.alias("verdict")
    )


def _with_parsed_fields(requests_df: DataFrame) -> DataFrame:
    """Add a `_members` struct of parsed fields, which is null if the body is malformed.

    Categorical features are variants; numeric features are doubles, or NaN if they have the wrong type.
    If typed parsing fails, fields are parsed as strings, which can hold any JSON value. In that fallback,
    string values are marked with a leading colon to distinguish them from other types.
    """
    marked_body = rf"""regexp_replace(body, r'({STRING_START_PATTERN}"\s*+(:)\s*+")({STRING_REST_PATTERN})|("{STRING_REST_PATTERN})', '$1$2$3$4')"""
    casts_sql = ", ".join(
        f"{(_to_variant_sql if name in CATEGORICAL_FEATURES else _to_number_sql)(f'm.{name}')} {name}"
        for name in FEATURES
    )
    fallback_sql = f"transform({_parse_body_sql(marked_body, 'string', 'string')}, m -> struct({casts_sql}, m._stamp))"
    typed_sql = _parse_body_sql("body", "variant", "double")
    return requests_df.selectExpr(
        "*", f"coalesce(get({typed_sql}, 0), get({fallback_sql}, 0)) AS _members"
    )


def _parse_body_sql(body: str, categorical_type: str, numeric_type: str) -> str:
    """Build SQL for a single-element array of the parsed body, or an empty array if it cannot be fully parsed.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the body is wrapped in
    an array with a sentinel holding the body's hash. The sentinel parses second only if nothing lies between them.
    """
    body_hash = "string(xxhash64(body))"
    wrapped = (
        f"""concat('{{"pair":[', {body}, ',{{"_stamp":"', {body_hash}, '"}}]}}')"""
    )
    fields = ", ".join(
        f"{name}: {categorical_type if name in CATEGORICAL_FEATURES else numeric_type}"
        for name in FEATURES
    )
    parsed = f"from_json({wrapped}, 'pair array<struct<{fields}, _stamp: string>>, unread string', {STRICT_JSON_OPTIONS})"
    is_fully_parsed = f"j.unread IS NULL AND size(j.pair) = 2 AND j.pair[0] IS NOT NULL AND j.pair[1]._stamp = {body_hash}"
    return f"transform(filter(array({parsed}), j -> {is_fully_parsed}), j -> j.pair[0])"


def _variant_to_string_sql(variant: str) -> str:
    """Build SQL to extract a JSON string. Other types yield null, since only strings can be cast to binary."""
    return f"string(try_cast({variant} AS binary))"


def _to_variant_sql(marked: str) -> str:
    """Build SQL to convert a colon-prefixed string to a variant. Other types only need a non-string placeholder."""
    return f"if(startswith({marked}, ':'), substr({marked}, 2)::variant, length({marked})::variant)"


def _to_number_sql(marked: str) -> str:
    """Build SQL to cast a number, boolean or colon-prefixed numeric string to a double."""
    content = f"if(startswith({marked}, ':'), substr({marked}, 2), {marked})"
    return f"""CASE WHEN {content} RLIKE r'{JSON_NUMBER_PATTERN}' THEN double({content})
                    WHEN {marked} IN ('true', 'false') THEN double({marked} = 'true')
                    WHEN {marked} IS NOT NULL THEN double('NaN') END"""


def _is_missing_sql(variant: str) -> str:
    return f"{variant} IS NULL OR is_variant_null({variant})"


def _validation_error_sql(feature: str) -> str:
    """Build SQL for a feature's first validation error, or null if it is valid."""
    if feature in CATEGORICAL_FEATURES:
        checks = [
            (_is_missing_sql(f"_members.{feature}"), "missing"),
            (f"{feature} IS NULL", "type"),
        ]
    else:
        checks = [
            (f"{feature} IS NULL", "missing"),
            (f"abs({feature}) >= double('inf')", "type"),
        ]
    if feature in INTEGER_FEATURES:
        checks.append((f"{feature} <> rint({feature})", "type"))
    if feature in REQUEST_BOUNDS:
        low, high = REQUEST_BOUNDS[feature]
        checks.append(
            (f"{feature} < double('{low}') OR {feature} > double('{high}')", "range")
        )
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{feature}:{error}'" for condition, error in checks
        )
        + " END"
    )
