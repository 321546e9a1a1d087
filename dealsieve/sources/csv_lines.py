"""Parse CSV lines into typed rows, with a rejection reason for each invalid line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_csv,
    transform,
    when,
)

from dealsieve.functions.text import (
    parse_csv_fields,
    parse_booleans,
    parse_decimals,
    parse_ids,
    parse_instants,
    parse_integers,
)
from dealsieve.operators.ordering import get_earliest_per_key, with_row_number
from dealsieve.operators.reshape import with_pushdown_barrier
from dealsieve.sources.output import CSV_OPTIONS
from dealsieve.sources.tables import COMPANY_COLUMN_TYPES, LOG_COLUMN_TYPES

FIELD_PARSERS = {
    "string": lambda fields: fields,
    "double": parse_decimals,
    "int": parse_integers,
    "bigint": parse_ids,
    "boolean": parse_booleans,
    "timestamp": parse_instants,
}

# Strings treated as null in deliveries, plus the extra variants found in exports from other tools.
DELIVERY_NULL_VALUES = ("", "NA", "N/A", "NaN", "null")
FILE_NULL_VALUES = (*DELIVERY_NULL_VALUES, "nan", "NULL")

EMPTY_LINE_REASON = "line:empty"
HEADER_LINE_REASON = "line:header"


def parse_lines(
    lines: DataFrame,
    column_types: Mapping[str, str],
    null_values: Sequence[str] = ("",),
) -> DataFrame:
    """Parse `line_text` into the columns in `column_types` (name to type), and add a rejection `reason`.

    For a valid line, both `reason` and `line_text` are null. Otherwise `reason` holds the first error:
    `line:empty`, `line:open_quote`, `line:field_count`, `line:header`, or `<column>:type` for a field that
    cannot be parsed as its declared type.
    """
    return _parse_fields(
        lines, parse_csv_fields(col("line_text")), column_types, null_values
    )


def parse_multiline_records(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Like `parse_lines`, but for multiline CSV files whose header matches `column_types`.

    Record boundaries can only be found by reading from the start of the file, so each file is read by one task.
    """
    schema = ", ".join(f"`{name}` string" for name in [*column_types, "_unread"])
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "_unread",
    }
    records = (
        spark.read.options(**CSV_OPTIONS, **options)
        .csv(str(path), schema)
        .select(
            col("_metadata.file_path").alias("file_name"),
            coalesce("_unread", to_csv(struct(*column_types), {"escape": '"'})).alias(
                "line_text"
            ),
            when(isnull("_unread"), array(*column_types))
            .otherwise(array())
            .alias("_fields"),
        )
    )
    return _parse_fields(
        records, col("_fields"), column_types, DELIVERY_NULL_VALUES
    ).drop("_fields")


def _parse_fields(
    lines: DataFrame,
    fields: Column,
    column_types: Mapping[str, str],
    null_values: Sequence[str],
) -> DataFrame:
    normalized_fields = transform(
        fields, lambda field: when(~field.isin(*null_values), field)
    )
    field_exprs = {
        name: f"get(_texts, {index})" for index, name in enumerate(column_types)
    }

    # Parse fields of the same type as one array to keep the generated code small enough for the JIT compiler.
    typed_arrays, typed_columns = {}, {}
    for dtype in dict.fromkeys(column_types.values()):
        names = [name for name in column_types if column_types[name] == dtype]
        typed_arrays[f"_{dtype}s"] = FIELD_PARSERS[dtype](
            F.expr(f"array({', '.join(field_exprs[name] for name in names)})")
        )
        typed_columns |= {
            name: F.expr(f"get(_{dtype}s, {index})") for index, name in enumerate(names)
        }

    type_checks = (
        f"WHEN `{name}` IS NULL AND {expr} IS NOT NULL THEN '{name}:type'"
        for name, expr in field_exprs.items()
    )
    reason = (
        when(col("line_text") == "", EMPTY_LINE_REASON)
        .when(isnull("_texts"), "line:open_quote")
        .when(size("_texts") != len(column_types), "line:field_count")
        .when(col("_texts") == lit(list(column_types)), HEADER_LINE_REASON)
        .otherwise(F.expr(f"CASE {' '.join(type_checks)} END"))
    )
    parsed = (
        lines.withColumn("_texts", normalized_fields)
        .withColumns(typed_arrays)
        .withColumns(typed_columns)
    )
    validated = with_pushdown_barrier(parsed, "reason", reason).selectExpr(
        *lines.columns, *column_types, "reason"
    )
    return validated.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )


def parse_deliveries(startup_lines: DataFrame) -> DataFrame:
    """Parse delivery lines into labelled company records. Headers and empty lines are expected and dropped."""
    return _drop_headers_and_empty_lines(
        parse_lines(startup_lines, COMPANY_COLUMN_TYPES, DELIVERY_NULL_VALUES)
    )


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Parse a batch of lines into prediction log rows, deduplicated by log id."""
    return parse_lines(log_lines.dropDuplicates(["log_id"]), LOG_COLUMN_TYPES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `line_text`, numbering lines from 1 in file and position order."""
    lines = spark.read.text(str(path)).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line_text"),
    )
    numbered = with_row_number(
        lines, [], ["file_name", "block", "place_in_block"], "line_id"
    )
    return numbered.select("line_id", "file_name", "line_text")


def parse_files(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Like `parse_lines`, but for CSV files with a header. The first column in `column_types` is the id column."""
    lines = read_lines(spark, path)
    first_lines = get_earliest_per_key(lines, ["file_name"], ["line_id"])
    headers = first_lines.select(parse_csv_fields(col("line_text"))).distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"The files in {path} must all start with the same header.")
    ((header,),) = headers
    if not header or not all(
        column_types.get(name) in FIELD_PARSERS for name in header
    ):
        raise ValueError(
            f"The header of {path} must name plain columns out of {list(column_types)}, not {header}."
        )
    parsed = _drop_headers_and_empty_lines(
        parse_lines(
            lines, {name: column_types[name] for name in header}, FILE_NULL_VALUES
        )
    )
    id_column = next(iter(column_types))
    missing_columns = {
        name: col("line_id") if name == id_column else lit(None)
        for name in column_types
        if name not in header
    }
    return parsed.withColumns(
        {
            name: value.cast(column_types[name])
            for name, value in missing_columns.items()
        }
    )


def _drop_headers_and_empty_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(
        col("reason").isNull()
        | ~col("reason").isin(EMPTY_LINE_REASON, HEADER_LINE_REASON)
    )
