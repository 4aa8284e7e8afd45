"""Schema enforcement and evolution: column types, NOT NULL constraints, string lengths and added columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from billstrata.errors import LoadAborted
from billstrata.sources.schemas import Field

_VIOLATION_MESSAGES = {
    "missing": "a value is required",
    "too_long": "a value is longer than the declared width",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's names, order and types. Missing columns are filled with null."""
    input_cols = set(df.columns)
    source_exprs = {
        field.name: f"`{field.name}`" if field.name in input_cols else "NULL"
        for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def merge_declared_columns(
    stored_schema: StructType, declared_schema: StructType
) -> StructType:
    """Add missing declared columns to the stored schema, inserting each after the column declared before it."""
    merged_fields = list(stored_schema.fields)
    position = 0
    for field in declared_schema:
        names = [existing.name for existing in merged_fields]
        if field.name in names:
            position = names.index(field.name)
        else:
            merged_fields.insert(position, field)
        position += 1
    return StructType(merged_fields)


def first_violation(
    fields: Iterable[Field], value_exprs: Mapping[str, str] | None = None
) -> Column:
    """Return a row's first constraint violation as 'too_long:<column>' or 'missing:<column>', or null if it is valid.

    Length violations take precedence over missing values, both within a row and when taking the max across rows.
    `value_exprs` maps field names to SQL expressions; other fields are read from the column of the same name.
    """
    length_checks, null_checks = [], []
    for field in fields:
        value = (value_exprs or {}).get(field.name, f"`{field.name}`")
        if field.required:
            null_checks.append(f"WHEN {value} IS NULL THEN 'missing:{field.name}'")
        if field.width is not None:
            # Check the byte length first: it needs no scan of the string and short-circuits for nearly every value.
            too_long = f"octet_length({value}) > {field.width} AND length({value}) > {field.width}"
            length_checks.append(f"WHEN {too_long} THEN 'too_long:{field.name}'")
    return expr(
        f"CASE {' '.join(length_checks + null_checks)} END"
        if length_checks or null_checks
        else "CAST(NULL AS STRING)"
    )


def raise_on_violation(violation: str | None, table_name: str) -> None:
    """Raise `LoadAborted` if `violation`, a result of `first_violation`, is not null."""
    if violation:
        kind, column = violation.split(":", 1)
        raise LoadAborted(kind, f"{table_name}.{column}: {_VIOLATION_MESSAGES[kind]}")


def list_violations(df: DataFrame, fields: Iterable[Field], id_col: str) -> DataFrame:
    """Return one row per input row and violated constraint, with actual and declared lengths for length violations."""
    checks = []
    for field in fields:
        value, name = f"`{field.name}`", f"'{field.name}'"
        if field.required:
            checks.append(
                f"IF({value} IS NULL, struct({name}, 'missing', int(NULL), int(NULL)), NULL)"
            )
        if field.width is not None:
            length = f"length({value})"
            checks.append(
                f"IF({length} > {field.width}, struct({name}, 'too_long', {length}, {field.width}), NULL)"
            )
    violations = df.selectExpr(
        f"`{id_col}`", f"inline(array_compact(array({', '.join(checks)})))"
    )
    return violations.toDF(
        id_col, "column_name", "violation", "actual_length", "declared_length"
    )
