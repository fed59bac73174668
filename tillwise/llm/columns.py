"""Column helpers that avoid re-evaluating expensive expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, from_json, lit, transform

from tillwise.frames import with_column_evaluated_once


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def nested_literal(value: object, ddl: str) -> Column:
    """Build a large nested literal that Catalyst constant-folds once, not element by element."""
    return from_json(lit(json.dumps(value)), ddl)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "fields")
    staged_df = with_column_evaluated_once(df, temp_col, struct_expr)
    columns = {
        field: col(temp_col)[field]
        for field in staged_df.schema[temp_col].dataType.names
    }
    return staged_df.withColumns(columns).drop(temp_col)
