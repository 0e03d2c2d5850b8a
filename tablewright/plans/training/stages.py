"""Three-stage pipeline from raw census lines to an income model. Each stage can be run and resumed independently.

A stage writes a manifest after all its outputs. The manifest records the stage's inputs, so the stage is
skipped while they are unchanged. An interrupted stage has no valid manifest and is rerun.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql.functions import col

from tablewright.operators.catalog.entries import TableAnnotations, get_dataset_entries
from tablewright.operators.learning.dictionaries import fill_unknown
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import MODEL_INPUT_COL, Trainer, fit_model
from tablewright.operators.learning.splits import with_ordered_subset
from tablewright.operators.learning.targets import fit_targets
from tablewright.plans import census
from tablewright.plans.training.steps import compute_metrics_by_group, subset
from tablewright.sources.census_lines import FIELDS, parse_valid_rows
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    CENSUS_CATEGORICAL,
    CENSUS_TARGET,
    fingerprint,
    read_table,
)

logger = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "validate": ("validated_metadata", "valid_lines"),
    "prepare": ("processed_data", "column_transformations"),
    "train": ("model", "predictions", "feature_importances", "metrics"),
}


def _get_output_versions(outputs: OutputFolder, stage: str) -> dict[str, str | None]:
    completed_paths = outputs.finished("*")
    return {
        name: (
            completed_paths[name].rsplit("/", 1)[1] if name in completed_paths else None
        )
        for name in STAGE_OUTPUTS[stage]
    }


def _manifest(outputs: OutputFolder, stage: str) -> dict | None:
    """Return the stage's manifest, or None if it is missing or does not match the latest output versions."""
    if not outputs.finished(f"{stage}_manifest"):
        return None
    manifest = outputs.read_record(f"{stage}_manifest")
    return (
        manifest
        if manifest["outputs"] == _get_output_versions(outputs, stage)
        else None
    )


def _read_manifest_outputs(outputs: OutputFolder, stage: str) -> dict:
    manifest = _manifest(outputs, stage)
    if manifest is None:
        raise RuntimeError(f"Stage {stage!r} has not finished in {outputs.root}")
    return manifest["outputs"]


def _run_stage(
    outputs: OutputFolder,
    stage: str,
    inputs: dict[str, Any],
    stage_fn: Callable[[], None],
) -> bool:
    manifest = _manifest(outputs, stage)
    if manifest and manifest["inputs"] == inputs:
        logger.info("Stage %s is up to date", stage)
        return False
    stage_fn()
    outputs.write_record(
        f"{stage}_manifest",
        {"inputs": inputs, "outputs": _get_output_versions(outputs, stage)},
    )
    return True


def validate(outputs: OutputFolder, data_dir: str) -> bool:
    """Write the valid lines and the catalog entries for their fields. Returns whether the stage ran."""
    spark = outputs.spark

    def validate_lines() -> None:
        entries = get_dataset_entries(
            read_table(spark, data_dir, "column_catalog"), "census_people"
        )
        lines = (
            read_table(spark, data_dir, "census_lines")
            .select("line_id", "line_text")
            .distinct()
        )
        field_entries = entries.filter(col("column_name").isin(*FIELDS))
        outputs.write_tables(
            validated_metadata=field_entries, valid_lines=parse_valid_rows(lines)
        )

    return _run_stage(
        outputs,
        "validate",
        {"files": fingerprint(spark, data_dir, "census_lines", "column_catalog")},
        validate_lines,
    )


def prepare(outputs: OutputFolder) -> bool:
    """Fit the feature encoding and write each line with its feature vector. Returns whether the stage ran."""

    def encode_features() -> None:
        annotations = TableAnnotations.load(
            outputs.read_table("validated_metadata"), "census_people", FIELDS
        )
        lines = fill_unknown(
            annotations.attach(outputs.read_table("valid_lines")), CENSUS_CATEGORICAL
        )
        feature_space = census.fit_feature_space(lines)
        feature_space.save(outputs.new_version("column_transformations"))
        outputs.write_table(
            "processed_data", feature_space.with_sparse_input(lines, MODEL_INPUT_COL)
        )

    return _run_stage(
        outputs, "prepare", _read_manifest_outputs(outputs, "validate"), encode_features
    )


def train(
    outputs: OutputFolder, trainer: Trainer = Trainer(), train_share: float = 0.8
) -> bool:
    """Train on the first ``train_share`` of lines by ``line_id`` and score all lines. Returns whether the stage ran."""

    def train_and_score() -> None:
        feature_space = FeatureSpace.load(
            outputs.spark, outputs.latest("column_transformations")
        )
        lines = with_ordered_subset(
            outputs.read_table("processed_data"), "line_id", [train_share]
        )
        (target,) = fit_targets(lines, [census.INCOME_TASK])
        model = fit_model(subset(lines, "train"), feature_space, target, trainer)
        outputs.write_record("feature_importances", model.column_importances())
        unencoded = lines.drop(MODEL_INPUT_COL)
        model.save(
            outputs.spark,
            outputs.new_version("model"),
            columns=TableAnnotations.attached_to(unencoded).entries,
        )
        scored = model.predict(unencoded).select(
            "line_id", "subset", CENSUS_TARGET, "probability", "predicted", "outputs"
        )
        predictions = outputs.write_table("predictions", scored)
        outputs.report(
            "metrics", compute_metrics_by_group(model.with_truth(predictions), "subset")
        )

    settings = asdict(trainer) | {"train_share": train_share}
    return _run_stage(
        outputs,
        "train",
        _read_manifest_outputs(outputs, "prepare") | settings,
        train_and_score,
    )
