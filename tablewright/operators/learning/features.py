"""A table's numeric and one-hot feature space, fitted once and then applied to any rows.

Every category gets an indicator, regardless of cardinality. Categories are stored in a lookup table that is joined
to the data, and rows use a sparse representation, so the per-row cost does not depend on the number of features.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablewright.functions.core import (
    column,
    finite_or_null,
    is_finite,
    typed_literal,
    evaluate_once,
)
from tablewright.operators.learning.dictionaries import (
    EncodedColumn,
    describe_encoded_columns,
    fit_category_codes,
    join_category_codes,
)
from tablewright.operators.learning.kernels import map_rows
from tablewright.session import (
    run_concurrently,
    create_local_df,
    materialize,
    union_all,
)
from tablewright.sources.outputs import escape_glob, read_record, write_record

PACKED_COL = "_packed"


@dataclass(frozen=True)
class NumericFeature:
    """Numeric column statistics. ``deviation`` is the standard deviation after mean imputation, or 0 if constant."""

    name: str
    mean: float
    deviation: float

    def standardized(self) -> Column:
        if not self.deviation:
            return lit(0.0)
        value = column(self.name).cast("double")
        return when(
            is_finite(value), (value - self.mean) * (1 / self.deviation)
        ).otherwise(0.0)


def _fit_numeric_features(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[NumericFeature]]:
    values = [finite_or_null(column(name).cast("double")) for name in columns]
    moments = [
        array(avg(v), when(F.min(v) < F.max(v), var_pop(v) * count(v))) for v in values
    ]
    row_count, *stats = df.agg(count("*"), *moments).first()
    return row_count, [
        NumericFeature(
            name,
            mean or 0.0,
            math.sqrt(sum_squares / row_count) if sum_squares else 0.0,
        )
        for name, (mean, sum_squares) in zip(columns, stats, strict=True)
    ]


def _offset_codes(codes: Column, offset: int) -> Column:
    return coalesce(transform(codes, lambda code: code + offset), array())


def unpack_features(
    packed: np.ndarray, numeric_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``PACKED_COL`` rows into numeric values and indicator positions, using -1 for missing positions."""
    return packed[:, :numeric_count], np.nan_to_num(
        packed[:, numeric_count:], nan=-1
    ).astype(np.intp)


def sparse_product(
    packed: np.ndarray, numeric_count: int, weights: np.ndarray
) -> np.ndarray:
    """Multiply packed rows by ``weights``, summing in a fixed order so equal rows give bitwise-identical results."""
    numeric_values, positions = unpack_features(packed, numeric_count)
    product = np.zeros((len(packed), weights.shape[1]))
    for i, values in enumerate(numeric_values.T):
        product += values[:, None] * weights[i]
    for indices in positions.T:
        terms = weights.take(indices, axis=0)
        terms[indices < 0] = 0
        product += terms
    return product


@dataclass(frozen=True)
class FeatureSpace:
    """A feature vector layout: numeric features, then each categorical column's indicators in ascending order.

    Array columns come last, with one indicator per distinct element. Model input consists of the
    standardized numeric values and the 0/1 indicators. Null and unseen values set no indicator.
    """

    row_count: int
    numeric: list[NumericFeature]
    categorical: list[EncodedColumn]
    codes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "FeatureSpace":
        """Compute numeric statistics and category codes over all rows."""

        def fit_categorical() -> tuple[list[EncodedColumn], DataFrame]:
            codes = materialize(fit_category_codes(df, categorical_cols))
            return (
                sorted(
                    describe_encoded_columns(df, categorical_cols, codes),
                    key=lambda feature: feature.is_list,
                ),
                codes,
            )

        numeric_fit, categorical_fit = run_concurrently(
            df.sparkSession,
            lambda: _fit_numeric_features(df, numeric_cols),
            fit_categorical,
        )
        return cls(*numeric_fit, *categorical_fit)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSpace":
        record = read_record(spark, folder)
        features = spark.read.parquet(escape_glob(f"{folder}/features"))
        codes = features.filter(isnotnull("code")).drop(
            "position", "feature_name", "mean", "deviation"
        )
        numeric = [NumericFeature(**feature) for feature in record["numeric"]]
        return cls(
            record["row_count"],
            numeric,
            [EncodedColumn(**feature) for feature in record["categorical"]],
            codes,
        )

    def save(self, folder: str) -> None:
        """Write the ``features`` table and the metadata required by ``load`` to a new folder."""
        self.features().write.parquet(f"{folder}/features")
        columns = {
            "numeric": list(map(asdict, self.numeric)),
            "categorical": list(map(asdict, self.categorical)),
        }
        write_record(
            self.codes.sparkSession, folder, {"row_count": self.row_count} | columns
        )

    def without(self, columns: Sequence[str]) -> "FeatureSpace":
        numeric, categorical = [
            [feature for feature in group if feature.name not in columns]
            for group in self._kinds
        ]
        return (
            replace(self, numeric=numeric, categorical=categorical) if columns else self
        )

    @property
    def _kinds(self) -> tuple[list[NumericFeature], list[EncodedColumn]]:
        return self.numeric, self.categorical

    @property
    def columns(self) -> list[str]:
        return [feature.name for group in self._kinds for feature in group]

    @property
    def spans(self) -> dict[str, slice]:
        """The slice of the feature vector occupied by each source column."""
        widths = [1] * len(self.numeric) + [
            feature.width for feature in self.categorical
        ]
        ends = accumulate(widths)
        return {
            name: slice(end - width, end)
            for name, width, end in zip(self.columns, widths, ends, strict=True)
        }

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(feature.width for feature in self.categorical)

    def features(self) -> DataFrame:
        """Return each feature's ``position``, ``feature_name``, ``mean`` and ``deviation``.

        Indicator rows also include their values from the ``codes`` table.
        """
        numeric_rows = [
            (i, feature.name, feature.mean, feature.deviation)
            for i, feature in enumerate(self.numeric)
        ]
        schema = "position int, feature_name string, mean double, deviation double"
        offsets = typed_literal(
            {name: span.start for name, span in self.spans.items()}, "map<string,int>"
        )
        frequency = col("row_count") / max(self.row_count, 1)
        indicators = self.codes.withColumns(
            {
                "position": offsets[col("column_name")] + col("code"),
                "feature_name": concat_ws("_", "column_name", "category"),
                "mean": frequency,
                "deviation": sqrt(frequency * (1 - frequency)),
            }
        )
        spark = self.codes.sparkSession
        return union_all(
            [
                create_local_df(spark, numeric_rows, schema).coalesce(1),
                indicators.filter(isnotnull("position")),
            ]
        )

    @cached_property
    def _scaling(self) -> pa.Table:
        """Per-feature statistics, collected to the driver only for results that already have one entry per feature."""
        return (
            self.features()
            .select("position", "feature_name", "mean", "deviation")
            .toArrow()
            .sort_by("position")
        )

    @property
    def names(self) -> list[str]:
        return self._scaling["feature_name"].to_pylist()

    @property
    def means(self) -> np.ndarray:
        return np.array(self._scaling["mean"])

    @property
    def deviations(self) -> np.ndarray:
        return np.array(self._scaling["deviation"])

    def standardizer(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(centre, factor)`` such that ``(input - centre) * factor`` also standardizes the indicators."""
        is_numeric = np.arange(self.width) < len(self.numeric)
        deviations = self.deviations
        factor = np.divide(
            1, deviations, out=np.zeros(self.width), where=deviations > 0
        )
        return np.where(is_numeric, 0, self.means), np.where(is_numeric, 1, factor)

    def _with_dense(
        self,
        df: DataFrame,
        output_col: str,
        numeric_exprs: list[Column],
        off_values: np.ndarray,
        on_values: np.ndarray,
    ) -> DataFrame:
        def encode_indicators(feature: EncodedColumn, code: Column) -> Column:
            span = self.spans[feature.name]
            if feature.is_narrow:
                lookup = np.where(
                    np.eye(feature.width + 1, feature.width),
                    on_values[span],
                    off_values[span],
                )
                return get(
                    typed_literal(lookup.tolist(), "array<array<double>>"),
                    coalesce(code, lit(feature.width)),
                )
            off_array, on_array = [
                typed_literal(values[span].tolist(), "array<double>")
                for values in (off_values, on_values)
            ]
            if feature.is_list:
                return transform(
                    off_array,
                    lambda value, i: when(
                        array_contains(code, i), on_array[i]
                    ).otherwise(value),
                )
            index = coalesce(code, lit(feature.width))
            return concat(
                F.slice(off_array, 1, index),
                F.slice(on_array, index + 1, 1),
                F.slice(off_array, index + 2, feature.width),
            )

        encoded, code_cols = join_category_codes(df, self.categorical, self.codes)
        indicators = map(encode_indicators, self.categorical, map(col, code_cols))
        return encoded.withColumn(
            output_col, concat(array(*numeric_exprs).cast("array<double>"), *indicators)
        ).drop(*code_cols)

    def with_one_hot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a dense array of unscaled numeric values (nulls included) followed by 0/1 indicators."""
        numeric_exprs = [
            column(feature.name).cast("double") for feature in self.numeric
        ]
        return self._with_dense(
            df, output_col, numeric_exprs, np.zeros(self.width), np.ones(self.width)
        )

    def with_standardized(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a dense array of features scaled to zero mean and unit population variance. Constant features are 0."""
        (centre, factor), numeric_exprs = self.standardizer(), [
            feature.standardized() for feature in self.numeric
        ]
        return self._with_dense(
            df, output_col, numeric_exprs, 0 - centre * factor, (1 - centre) * factor
        )

    def with_packed(self, df: DataFrame) -> DataFrame:
        """Add ``PACKED_COL``, the compact model input: standardized numerics, then each category's position or null."""
        encoded, code_cols = join_category_codes(df, self.categorical, self.codes)
        scalars = [numeric.standardized() for numeric in self.numeric]
        arrays = []
        spans = self.spans
        for feature, code in zip(self.categorical, map(col, code_cols), strict=True):
            if feature.is_list:
                arrays.append(_offset_codes(code, spans[feature.name].start))
            else:
                scalars.append(code + spans[feature.name].start)
        packed = concat(array(*scalars).cast("array<double>"), *arrays)
        return encoded.withColumn(PACKED_COL, packed).drop(*code_cols)

    def with_sparse_input(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model input as a sparse MLlib vector.

        This round-trips through JSON because only Spark's readers can build such a vector from plain columns.
        """
        numeric_count = len(self.numeric)
        positions = F.slice(PACKED_COL, numeric_count + 1, size(PACKED_COL)).cast(
            "array<int>"
        )
        compacted = self.with_packed(df).withColumn(
            PACKED_COL, evaluate_once(array_compact(PACKED_COL))
        )
        fields = {
            "type": lit(0),
            "size": lit(self.width),
            "indices": concat(
                typed_literal(list(range(numeric_count)), "array<int>"), positions
            ),
            "values": concat(
                F.slice(PACKED_COL, 1, numeric_count),
                array_repeat(lit(1.0), size(PACKED_COL) - numeric_count),
            ),
        }
        vector_json = to_json(
            struct(
                struct(*[value.alias(key) for key, value in fields.items()]).alias(
                    "vector"
                )
            )
        )
        vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        return compacted.withColumn(output_col, vector).drop(PACKED_COL)

    def with_linear_scores(
        self,
        df: DataFrame,
        output_col: str,
        weights: np.ndarray,
        intercepts: np.ndarray,
    ) -> DataFrame:
        """Add ``input @ weights + intercepts`` as an array column.

        A single score uses a native Spark expression. Multiple scores would generate too much code, so they use NumPy.
        """
        numeric_count, weights = len(self.numeric), np.ascontiguousarray(weights)
        if len(intercepts) != 1:
            scores = map_rows(
                lambda packed: sparse_product(packed, numeric_count, weights)
                + intercepts,
                col(PACKED_COL),
            )
            return self.with_packed(df).withColumn(output_col, scores).drop(PACKED_COL)

        def score_categorical(feature: EncodedColumn, code: Column) -> Column:
            category_weights = typed_literal(
                weights[self.spans[feature.name], 0].tolist(), "array<double>"
            )
            if feature.is_list:
                return zeroifnull(
                    aggregate(code, lit(0.0), lambda acc, i: acc + category_weights[i])
                )
            return zeroifnull(category_weights[code])

        encoded, code_cols = join_category_codes(df, self.categorical, self.codes)
        terms = [
            feature.standardized() * float(weights[i, 0])
            for i, feature in enumerate(self.numeric)
        ]
        terms += map(score_categorical, self.categorical, map(col, code_cols))
        return encoded.withColumn(
            output_col, array(sum(terms, lit(float(intercepts[0]))))
        ).drop(*code_cols)
