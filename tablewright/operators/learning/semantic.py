"""Encode columns of any semantic type as numeric and categorical inputs for a feature space."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    date_from_unix_date,
    floor,
    get,
    lit,
    month,
    pmod,
    split,
    timestamp_diff,
    trim,
    try_divide,
    try_element_at,
    unix_seconds,
    weekday,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.core import column, is_finite
from tablewright.functions.dates import SECONDS_PER_DAY
from tablewright.functions.text import WORD_CHARACTER, lower_or_empty, extract_matches
from tablewright.operators.catalog.entries import SEMANTIC_TYPES, attach_metadata

FeatureParts = dict[str, Column]


def _infer_stype(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return (
            "sequence_numerical"
            if isinstance(data_type.elementType, NumericType)
            else "multicategorical"
        )
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "timestamp"
    return "numerical" if isinstance(data_type, NumericType) else "categorical"


def resolve_stypes(df: DataFrame, stypes: Mapping[str, str | None]) -> dict[str, str]:
    """Return the given semantic types, inferring missing or unknown ones from the column's data type."""
    return {
        name: (
            stype if stype in SEMANTIC_TYPES else _infer_stype(df.schema[name].dataType)
        )
        for name, stype in stypes.items()
    }


def _extract_time_features(
    col: Column, data_type: DataType
) -> tuple[FeatureParts, FeatureParts]:
    """Extract epoch seconds (numeric) and month, weekday and hour (categorical), in UTC if timezone-aware."""
    if isinstance(data_type, TimestampType):
        seconds = unix_seconds(col)
    else:
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        seconds = timestamp_diff(
            "second", epoch, col.cast("string").try_cast("timestamp_ntz")
        )
    date = date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
    hour = floor(pmod(seconds, lit(SECONDS_PER_DAY)) / 3600)
    return {"seconds": seconds}, {
        "month": month(date),
        "weekday": weekday(date),
        "hour": hour,
    }


def _extract_sequence_features(col: Column) -> FeatureParts:
    """Compute summary statistics over the finite values of an array."""
    values = F.filter(col.try_cast("array<double>"), is_finite)
    last = try_element_at(values, lit(-1))
    return {
        "length": array_size(values),
        "mean": try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), array_size(values)
        ),
        "min": array_min(values),
        "max": array_max(values),
        "last": last,
        "change": last - get(values, 0),
    }


@dataclass(frozen=True)
class SemanticEncoding:
    """Encodes the columns in ``stypes`` as features named ``<column>:<part>``. ``dimensions`` holds embedding sizes."""

    stypes: dict[str, str]
    dimensions: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, stypes: Mapping[str, str | None]) -> "SemanticEncoding":
        if unknown := {
            name: stype for name, stype in stypes.items() if stype not in SEMANTIC_TYPES
        }:
            raise ValueError(f"Unknown semantic types: {unknown}")
        array_cols = [
            name for name in stypes if isinstance(df.schema[name].dataType, ArrayType)
        ]
        embedding_cols = [
            name for name in array_cols if stypes[name] == "text_embedded"
        ]
        dims = (
            df.agg(
                *[F.max(array_size(column(name))) for name in embedding_cols]
            ).first()
            if embedding_cols
            else []
        )
        return cls(
            dict(stypes),
            {name: dim or 0 for name, dim in zip(embedding_cols, dims, strict=True)},
        )

    def without(self, columns: Sequence[str]) -> "SemanticEncoding":
        return replace(
            self,
            stypes={
                name: stype
                for name, stype in self.stypes.items()
                if name not in columns
            },
        )

    def _parts(
        self, name: str, data_type: DataType
    ) -> tuple[FeatureParts, FeatureParts]:
        col = column(name)
        stype = self.stypes[name]
        is_array = isinstance(data_type, ArrayType)
        if stype == "numerical":
            return {"value": col.try_cast("double")}, {}
        if stype == "timestamp":
            return _extract_time_features(col, data_type)
        if stype == "sequence_numerical":
            return (
                _extract_sequence_features(
                    col if is_array else array(col.cast("string"))
                ),
                {},
            )
        if name in self.dimensions:
            return {str(i): get(col, i) for i in range(self.dimensions[name])}, {}
        if is_array or stype == "categorical":
            return {}, {"value": col}
        if stype == "multicategorical":
            return {}, {"value": split(trim(col), r"\s*[,;|]\s*")}
        return {}, {"word": extract_matches(lower_or_empty(col), WORD_CHARACTER + "+")}

    def expand(self, df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
        """Return ``df`` with feature columns added, plus the numeric and categorical feature names.

        Text is tokenized into words, including ``text_embedded`` columns that still contain raw text.
        Each feature inherits its source column's metadata, with ``stype`` and ``source_column`` added.
        """
        numeric, categorical, metadata = {}, {}, {}
        for name, stype in self.stypes.items():
            numeric_parts, categorical_parts = self._parts(
                name, df.schema[name].dataType
            )
            numeric |= {f"{name}:{part}": col for part, col in numeric_parts.items()}
            categorical |= {
                f"{name}:{part}": col for part, col in categorical_parts.items()
            }
            feature_metadata = df.schema[name].metadata | {
                "stype": stype,
                "source_column": name,
            }
            metadata |= {
                f"{name}:{part}": feature_metadata
                for part in numeric_parts | categorical_parts
            }
        return (
            attach_metadata(df.withColumns(numeric | categorical), metadata),
            list(numeric),
            list(categorical),
        )
