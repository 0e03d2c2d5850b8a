"""Parser for raw census files, which have 15 unquoted, comma-separated fields per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    concat_ws,
    get,
    lit,
    split,
    transform,
    when,
)

from tablewright.functions.core import evaluate_once
from tablewright.sources.tables import CENSUS_CATEGORICAL, CENSUS_NUMERIC, CENSUS_TARGET

NUMERIC_FIELDS = (*CENSUS_NUMERIC, CENSUS_TARGET)
FIELDS = (*CENSUS_CATEGORICAL, *NUMERIC_FIELDS)

AGE_RANGE = (16, 100)
EDUCATION_RANGE = (1, 21)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` and typed fields, which are null unless the status is ``ok``. Supports streaming.

    Lines are split manually because Spark's CSV reader pads short lines and does not report rejection reasons.
    """
    tokens = split("line_text", ",", len(FIELDS) + 1)
    trimmed = transform(tokens, lambda token: btrim(token, lit(" \t\r")))
    fields = transform(trimmed, lambda token: when(~token.isin("", "?"), token))
    parts = col("_parts")
    has_valid_numbers = concat_ws(",", *NUMERIC_FIELDS, lit("")).rlike(
        r"\A(-?[0-9]{1,9},)*\z"
    )
    status = (
        when(col(FIELDS[0]) == FIELDS[0], "header")
        .when(~array_size(parts).eqNullSafe(len(FIELDS)), "bad_shape")
        .when(~has_valid_numbers, "bad_number")
        .when(~col("n_feature_0").try_cast("int").between(*AGE_RANGE), "bad_age")
        .when(
            ~col("n_feature_2").try_cast("int").between(*EDUCATION_RANGE),
            "bad_education",
        )
        .when(col(CENSUS_TARGET).try_cast("int").isin(0, 1), "ok")
        .otherwise("bad_target")
    )
    is_valid = col("status") == "ok"
    typed_cols = {
        name: when(is_valid, col(name)).try_cast(
            "int" if name in NUMERIC_FIELDS else "string"
        )
        for name in FIELDS
    }
    return (
        lines.withColumn("_parts", evaluate_once(fields))
        .withColumns({name: get(parts, index) for index, name in enumerate(FIELDS)})
        .withColumn("status", evaluate_once(status))
        .withColumns(typed_cols)
        .drop("_parts")
    )


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed fields for lines with status ``ok``."""
    return parse_lines(lines).filter(col("status") == "ok").select("line_id", *FIELDS)
