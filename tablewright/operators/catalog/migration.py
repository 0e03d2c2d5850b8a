"""Backward-compatible migration of a table's legacy columns to descriptive, documented ones."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, trim

from tablewright.functions.core import column
from tablewright.functions.derive import parse_number
from tablewright.operators.catalog.entries import attach_metadata
from tablewright.session import create_local_df

Transformation = Callable[[Column], Column]


def multiply_by(rate_col: str) -> Transformation:
    """Return a transformation that multiplies a value by ``rate_col``. Decimals stay exact."""
    return lambda value: value * column(rate_col)


TRANSFORMATIONS: dict[str, Transformation] = {
    "convert_to_usd": multiply_by("fx"),
    "round_to_nearest_dollar": lambda value: F.round(value).cast("bigint"),
    "to_number": parse_number,
    "trim": trim,
    "lower": lower,
}


@dataclass(frozen=True)
class MigrationRule:
    old_name: str
    new_name: str
    description: str
    business_purpose: str
    data_type: str
    unit: str | None = None
    transformations: tuple[str, ...] = ()

    def metadata(self) -> dict:
        return {
            "description": self.description,
            "business_purpose": self.business_purpose,
            "data_type": self.data_type,
            "unit": self.unit,
            "legacy_name": self.old_name,
            "transformation_history": self.transformations,
        }


def migrate(
    df: DataFrame,
    rules: Sequence[MigrationRule],
    transformations: Mapping[str, Transformation] = TRANSFORMATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Apply the rules and return the migrated table and a migration log. Rules for missing columns are skipped.

    Transformations are evaluated against the original row, so one rule may use a column that another renames.
    """
    active_rules = {
        rule.old_name: rule for rule in rules if rule.old_name in df.columns
    }
    new_names = [
        active_rules[name].new_name if name in active_rules else name
        for name in df.columns
    ]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"The rules give two columns the same name: {new_names}")
    if unknown := {
        name for rule in active_rules.values() for name in rule.transformations
    } - set(transformations):
        raise ValueError(f"Unknown transformations: {sorted(unknown)}")

    def migrate_column(name: str) -> Column:
        value = column(name)
        if name not in active_rules:
            return value
        for step in active_rules[name].transformations:
            value = transformations[step](value)
        return value.alias(active_rules[name].new_name)

    migrated_df = attach_metadata(
        df.select(*map(migrate_column, df.columns)),
        {rule.new_name: rule.metadata() for rule in active_rules.values()},
    )
    log_df = create_local_df(
        df.sparkSession,
        [
            (rule.old_name, rule.new_name, rule.transformations)
            for rule in active_rules.values()
        ],
        "old_name string, new_name string, transformations_applied array<string>",
    )
    return migrated_df, log_df


def with_legacy_names(migrated_df: DataFrame) -> DataFrame:
    """Add an alias for each migrated column under its legacy name, marked as deprecated.

    Legacy names are read from the column metadata, so only the stored table is required.
    """
    aliases = [
        column(field.name).alias(
            field.metadata["legacy_name"],
            metadata={
                "deprecated": True,
                "replaced_by": field.name,
                "comment": f"Deprecated: use {field.name}",
            },
        )
        for field in migrated_df.schema
        if field.metadata.get("legacy_name", field.name) not in migrated_df.columns
    ]
    return migrated_df.select("*", *aliases)
