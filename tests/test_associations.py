"""Tests for the association measures, using pandas as the reference, and for the table profile report."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from tablewright.operators.quality.associations import (
    ASSOCIATION_MEASURES,
    compute_associations,
)
from tablewright.plans.profiling.jobs import table_profile_report
from tests.comparison import assert_same_rows
from tests.tables import add_file, read_rows


def measured(pair_pdf: pd.DataFrame, numerical_cols: list[str]) -> dict:
    num_cols = [name for name in pair_pdf if name in numerical_cols]
    cat_cols = [name for name in pair_pdf if name not in numerical_cols]
    if pair_pdf.nunique().min() < 2:
        return {}
    if not cat_cols:
        return {
            "pearson": pair_pdf.corr().iloc[0, 1],
            "spearman": pair_pdf.rank().corr().iloc[0, 1],
        }
    if num_cols:
        group_means = pair_pdf.groupby(cat_cols[0])[num_cols[0]].transform("mean")
        return {
            "correlation_ratio": np.sqrt(
                group_means.var() / pair_pdf[num_cols[0]].var()
            )
        }
    observed = pair_pdf.value_counts().unstack(fill_value=0).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(pair_pdf)
    return {
        "cramers_v": np.sqrt(
            ((observed - expected) ** 2 / expected).sum()
            / len(pair_pdf)
            / (min(observed.shape) - 1)
        )
    }


def brute_force_associations(
    pdf: pd.DataFrame, numerical_cols: list[str]
) -> list[dict]:
    rows = []
    for a, b in combinations(sorted(pdf), 2):
        pair_pdf = pdf[[a, b]].dropna()
        measures = {
            name: float(value) * bool(abs(value) >= 1e-6)
            for name, value in measured(pair_pdf, numerical_cols).items()
        }
        rows.append(
            {"column_a": a, "column_b": b, "pair_count": len(pair_pdf)}
            | dict.fromkeys(ASSOCIATION_MEASURES)
            | measures
        )
    return rows


def test_associations_match_brute_force_with_ties_nulls_and_high_cardinality(spark):
    rng, num_rows = np.random.default_rng(0), 6000
    base = rng.normal(size=num_rows)
    numerical = {
        "a.b": base + 1e4,
        "mostly zero": np.where(base > 1, base.round(1), 0),
        "flat": 0.1,
        "void": np.nan,
    }
    categorical = {
        "Sign": np.sign(base + rng.normal(size=num_rows)),
        "many": rng.integers(900, size=num_rows),
        "one": 1,
    }
    pdf = pd.DataFrame(numerical | categorical).mask(rng.random((num_rows, 7)) < 0.1)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    assert_same_rows(
        compute_associations(df, list(numerical), list(categorical)),
        brute_force_associations(pdf, list(numerical)),
    )
    assert (
        compute_associations(df, ["flat"], []).count()
        == compute_associations(df, [], []).count()
        == 0
    )


def test_profile_report_uses_catalog_metadata_and_escapes_html(
    spark, small_dir, tmp_path
):
    sales_data = {
        "id": [1, 2, 3, 4],
        "size": [1, 3, 5, None],
        "paid": [True, True, False, False],
        "typed": list("1234"),
    }
    entries = [
        {"column_name": "id", "stype": "numerical", "purpose": "identifier"},
        {
            "column_name": "size",
            "stype": "numerical",
            "business_meaning": "a < b",
            "preprocessing_notes": "Clip",
        },
        {"column_name": "paid", "stype": "categorical", "description": "Settled"},
        {"column_name": "typed", "stype": "numerical"},
    ]
    entries = [entry | {"dataset_name": "sales", "ordinal": 1} for entry in entries]
    add_file(tmp_path, "sales", pa.table(sales_data))
    add_file(
        tmp_path,
        "column_catalog",
        pa.Table.from_pylist(entries, read_rows(small_dir, "column_catalog").schema),
    )
    expected_pair = {
        "column_a": "paid",
        "column_b": "size",
        "pair_count": 3,
        "pearson": None,
        "correlation_ratio": 0.75**0.5,
    }
    result_df = table_profile_report(spark, str(tmp_path), tmp_path / "out", ("sales",))
    assert_same_rows(
        result_df, [expected_pair | {"meaning_a": None, "meaning_b": "a < b"}]
    )

    (page,) = [
        path.read_text()
        for path in tmp_path.glob("out/html_reports/*/document=sales/part-*")
    ]
    expected_cells = ["size", "4", "1", "3", "1", "5", "3.0", "", "a &lt; b", "Clip"]
    assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    assert (
        "</td><td>".join(expected_cells) in page
        and "<td>0.866</td>" in page
        and "Settled" in page
    )
