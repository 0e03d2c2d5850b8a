"""End-to-end training jobs: derive labels, split, encode, train, score and report.

``family`` selects the single-task model type: ``linear``, ``forest`` or, for classification, ``neural``.
Iterative fits stop at ``loss_tolerance`` or after ``max_iterations``; the outputs record the stopping reason.
"""

import time
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tablewright.functions.core import column, numeric_columns
from tablewright.functions.derive import bin_right_closed
from tablewright.operators.catalog.entries import (
    TableAnnotations,
    find_orphaned_entries,
)
from tablewright.operators.learning import metrics
from tablewright.operators.learning.dictionaries import fill_unknown
from tablewright.operators.learning.fairness import (
    MAX_FITS,
    fit_with_parity,
    build_parity_report,
)
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import (
    LOSS_TOLERANCE,
    MAX_ITERATIONS,
    TaskModel,
    Trainer,
    encode_examples,
    fit_model,
)
from tablewright.operators.learning.multitask import (
    MultiTaskModel,
    SeparateModels,
    decode_class_label,
)
from tablewright.operators.learning.pca import PrincipalComponents
from tablewright.operators.learning.splits import assign_subset_by_key
from tablewright.operators.learning.table_models import TableModel, fit_table_models
from tablewright.operators.learning.targets import Target, Task, fit_targets
from tablewright.plans import census
from tablewright.plans.components.jobs import pca_analysis_report
from tablewright.plans.training import stages
from tablewright.plans.training.steps import (
    compute_metrics_by_group,
    fit_income_model,
    prepare_income_training_data,
    split_and_fit,
    subset,
)
from tablewright.session import (
    run_concurrently,
    create_local_df,
    materialize,
    repartition_small_scan,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    CENSUS_CATEGORICAL,
    CENSUS_SENSITIVE,
    CENSUS_TARGET,
    read_with_inferred_schema,
    read_table,
)

DEFAULT_TASKS = (
    Task("income_category", "categorical", CENSUS_TARGET),
    census.TASKS["is_senior"],
    census.TASKS["work_sector"],
    census.TASKS["education_years"],
)


def _run_single_task(
    labelled: DataFrame, task: Task, trainer: Trainer, outputs: OutputFolder
) -> tuple[DataFrame, Target]:
    """Train on the first 80% of the labelled rows, then write predictions and metrics for both subsets."""
    df, feature_space, (target,) = split_and_fit(
        labelled, [task], [0.8], used=isnotnull("label")
    )
    if task.task_type == "categorical" and len(target.train_classes) < 2:
        raise ValueError(
            f"{task.name} needs two classes in training, but has {target.train_classes}"
        )
    model = fit_model(subset(df, "train"), feature_space, target, trainer)
    outputs.report(
        "fit",
        model.convergence
        | {"table_rows": feature_space.row_count, "features": feature_space.width},
    )
    scored = model.predict(df)
    prediction_cols = [name for name in scored.columns if name not in df.columns]
    predictions = outputs.write_table(
        "predictions",
        scored.select(
            census.KEY_COL, "subset", census.AGE_COL, "label", *prediction_cols
        ),
    )
    outputs.report(
        "metrics", compute_metrics_by_group(model.with_truth(predictions), "subset")
    )
    return predictions, target


def senior_classifier_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train a binary classifier for age 50 or older, and score all rows with a non-null age."""
    is_senior = (col(census.AGE_COL) >= census.SENIOR_AGE).cast("int")
    labelled = census.read_people(spark, data_dir).withColumn("label", is_senior)
    outputs = OutputFolder.for_job(spark, "senior_classifier_run", output_dir)
    trainer = Trainer(family, max_iterations, loss_tolerance)
    scored, _ = _run_single_task(
        labelled, Task("is_senior", "binary", "label"), trainer, outputs
    )
    return scored.select(census.KEY_COL, "subset", "label", "probability", "predicted")


def noisy_age_regression_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train a regressor for age plus noise (standard deviation 2), and score all rows with a non-null age."""
    people = census.with_targets(census.read_people(spark, data_dir), age_noise=2.0)
    labelled = people.withColumnRenamed("predicted_age", "label")
    outputs = OutputFolder.for_job(spark, "noisy_age_regression_run", output_dir)
    trainer = Trainer(family, max_iterations, loss_tolerance)
    scored, _ = _run_single_task(
        labelled, Task("noisy_age", "regression", "label"), trainer, outputs
    )
    return scored.select(
        census.KEY_COL, "subset", col(census.AGE_COL).alias("age"), "label", "predicted"
    )


def age_group_classifier_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train a classifier for four age groups, and score all rows whose age falls in one of them."""
    age_group = bin_right_closed(col(census.AGE_COL), *census.FOUR_AGE_GROUPS)
    labelled = census.read_people(spark, data_dir).withColumn("label", age_group)
    outputs = OutputFolder.for_job(spark, "age_group_classifier_run", output_dir)
    trainer = Trainer(family, max_iterations, loss_tolerance)
    scored, target = _run_single_task(
        labelled, Task("age_group", "categorical", "label"), trainer, outputs
    )
    label_code = when(
        target.encoded() < len(target.train_classes), target.encoded()
    ).cast("int")
    return scored.select(
        census.KEY_COL, "subset", "label", label_code.alias("label_code"), "predicted"
    )


def _fit_tasks(
    df: DataFrame,
    feature_space: FeatureSpace,
    targets: list[Target],
    family: str,
    epochs: int,
) -> MultiTaskModel | SeparateModels:
    """Train linear heads jointly for ``epochs`` epochs. Other families fit one model per task and ignore ``epochs``."""
    if family == "linear":
        return MultiTaskModel.fit(df, feature_space, targets, epochs)
    return SeparateModels.fit(df, feature_space, targets, Trainer(family))


def multitask_four_target_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: tuple[Task, ...] = DEFAULT_TASKS,
    epochs: int = 3,
    family: str = "linear",
) -> DataFrame:
    """Train a multi-task model on mixed task types, and score the validation set of an 80/10/10 split."""
    people = census.with_targets(
        census.read_people(spark, data_dir), education_noise=1.0
    )
    df, feature_space, targets = split_and_fit(
        fill_unknown(people, CENSUS_CATEGORICAL), tasks, [0.8, 0.1]
    )
    model = _fit_tasks(df, feature_space, targets, family, epochs)
    outputs = OutputFolder.for_job(spark, "multitask_four_target_run", output_dir)
    scored = outputs.write_table(
        "outputs",
        model.predict(subset(df, "val"), census.KEY_COL).filter(isnotnull("y_true")),
    )
    outputs.report("metrics", compute_metrics_by_group(scored, "task_name"))
    is_regression = col("task_type") == "regression"
    return scored.select(
        census.KEY_COL,
        "task_name",
        decode_class_label(targets, col("y_true")).alias("label_class"),
        decode_class_label(targets, metrics.predicted_class()).alias("predicted_class"),
        when(is_regression, col("y_true")).alias("label_value"),
        when(is_regression, col("outputs")[0]).alias("predicted_value"),
    )


def multitask_loss_history(
    spark: SparkSession,
    data_dir: str,
    tasks: tuple[Task, ...] = DEFAULT_TASKS,
    epochs: int = 3,
) -> DataFrame:
    """Train a multi-task model and return the training and validation loss per task and epoch."""
    people = census.with_targets(
        census.read_people(spark, data_dir), education_noise=0.5
    )
    return MultiTaskModel.fit(*split_and_fit(people, tasks, [0.8]), epochs).history(
        spark
    )


def nine_target_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 6,
    analyse_components: bool = False,
    hide_sources: bool = False,
    family: str = "linear",
) -> DataFrame:
    """Train on all nine census targets with a 70/15/15 split, and evaluate each on the validation set.

    Losses are logged after every epoch and stored. ``analyse_components`` first runs ``pca_analysis_report``.
    Most targets are derived from a feature; ``hide_sources`` masks that feature per task to prevent target leakage.
    """
    outputs = OutputFolder.for_job(spark, "nine_target_experiment", output_dir)
    if analyse_components:
        outputs.write_table(
            "component_report", pca_analysis_report(spark, data_dir, outputs.root)
        )
    people = census.with_targets(census.read_people(spark, data_dir))
    masked_features = census.TARGET_SOURCES if hide_sources else {}
    tasks = [
        replace(task, hidden=masked_features.get(name, ()))
        for name, task in census.TASKS.items()
    ]
    df, feature_space, targets = split_and_fit(people, tasks, [0.7, 0.15])
    model = _fit_tasks(df, feature_space, targets, family, epochs)

    def write_losses() -> None:
        if isinstance(model, MultiTaskModel):
            outputs.write_table("loss_history", model.history(spark))
        else:
            for name in ("train", "val"):
                outputs.report(
                    f"{name}_losses",
                    compute_metrics_by_group(
                        model.predict(subset(df, name), census.KEY_COL), "task_name"
                    ),
                )

    scored, _ = run_concurrently(
        spark,
        lambda: materialize(
            metrics.score_rows(model.predict(subset(df, "val"), census.KEY_COL))
        ),
        write_losses,
    )
    task_sizes = create_local_df(
        spark,
        [
            (
                target.name,
                target.task_type,
                *map(target.rows, ("train", "val", "test")),
                target.class_count,
            )
            for target in targets
        ],
        "task_name string, task_type string, train_rows bigint, val_rows bigint, test_rows bigint, class_count int",
    )
    task_metrics = metrics.compute_metrics_by_task_type(scored, ["task_name"]).drop(
        "task_type", "row_count", "loss"
    )
    return task_sizes.join(task_metrics, "task_name", "left")


def annotated_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Select features and target from the catalog, train on the predefined train split, and score the test split.

    Saves the list of annotated columns missing from the table, the model, its test accuracy and a model explanation.
    """
    catalog = read_table(spark, data_dir, "column_catalog")
    people = read_with_inferred_schema(spark, data_dir, "census_people")
    outputs = OutputFolder.for_job(spark, "annotated_model_run", output_dir)
    annotations, _ = run_concurrently(
        spark,
        lambda: TableAnnotations.load(catalog, "census_people", people.columns),
        lambda: outputs.write_json(
            "absent_columns",
            find_orphaned_entries(catalog, "census_people", people.columns),
        ),
    )
    numeric_cols = annotations.columns(
        numeric_columns(people), purpose="feature", stype="numerical"
    )
    categorical_cols = annotations.columns(purpose="feature", stype="categorical")
    target_cols = annotations.columns(purpose="target")
    outputs.write_record(
        "explanation",
        annotations.explain([*numeric_cols, *categorical_cols])
        | {"model_family": family},
    )
    empty_df = create_local_df(
        spark, [], "person_id bigint, label string, predicted string, feature_count int"
    )
    if not target_cols or not numeric_cols + categorical_cols:
        return empty_df

    df = annotations.attach(people).withColumn("subset", col("split_name"))
    feature_space, (target,) = run_concurrently(
        spark,
        lambda: FeatureSpace.fit(subset(df, "train"), numeric_cols, categorical_cols),
        lambda: fit_targets(df, [Task(target_cols[0], "categorical")]),
    )
    if not target.rows("train"):
        return empty_df
    model = fit_model(
        subset(df, "train"),
        feature_space,
        target,
        Trainer(family, max_iterations, loss_tolerance),
    )
    model.save(spark, outputs.new_version("model"))
    scored = model.with_truth(model.predict(subset(df, "test")))
    output_cols = [
        census.KEY_COL,
        target.task.label().alias("label"),
        "predicted",
        "task_type",
        "y_true",
        "outputs",
    ]
    predictions = outputs.write_table(
        "predictions", scored.select(*output_cols, "subset")
    )
    outputs.report("metrics", compute_metrics_by_group(predictions, "subset"))
    return predictions.select(
        census.KEY_COL,
        "label",
        "predicted",
        lit(len(feature_space.columns)).alias("feature_count"),
    )


def catalog_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "legacy_customers",
    target: str = "debt",
    key: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train and save a model that predicts a column of any table from its catalog features, of any semantic type.

    Uses regression for a numerical target and classification otherwise. Holds out 20% of the rows, split by ``key``
    (default: the first column). Returns the metrics for both subsets.
    """
    df = read_with_inferred_schema(spark, data_dir, table)
    annotations = TableAnnotations.load(
        read_table(spark, data_dir, "column_catalog"), table, df.columns
    )
    key = key or df.columns[0]
    stypes = {
        name: stype
        for name, stype in annotations.feature_stypes().items()
        if stype and name != target
    }
    examples = annotations.attach(df).withColumn(
        "subset", assign_subset_by_key(column(key))
    )
    is_regression = target in numeric_columns(df) and target not in annotations.columns(
        stype="categorical"
    )
    task = Task(target, "regression" if is_regression else "categorical")
    (model,) = fit_table_models(
        examples, stypes, [task], Trainer(family, max_iterations, loss_tolerance)
    )
    outputs = OutputFolder.for_job(spark, "catalog_model_training", output_dir)
    model.save(spark, outputs.new_version("model"), key=key)
    scored = metrics.score_rows(model.compare(examples, ["subset"]))
    return outputs.write_table(
        "metrics", metrics.compute_loss_and_accuracy(scored, ["subset"])
    )


def catalog_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    table: str = "legacy_customers",
    model: str = "model",
    key: str | None = None,
) -> DataFrame:
    """Score every row of a table with the latest version of ``model`` saved in ``model_dir`` by any job.

    The table must contain the model's features; the target is not required. Rows are identified by ``key``, falling
    back to the key saved with the model and then to the first column. If ``model_dir`` is omitted, the default
    ``catalog_model_training`` model is trained first.
    """
    artifacts = OutputFolder.for_job(spark, "catalog_model_training", model_dir)
    if model_dir is None:
        catalog_model_training(spark, data_dir, artifacts.root)
    df = read_with_inferred_schema(spark, data_dir, table)
    key = key or artifacts.read_record(model).get("key", df.columns[0])
    return (
        TableModel.load(spark, artifacts.latest(model))
        .predict(df)
        .select(column(key), "predicted")
    )


def validate_prepare_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Validate raw lines, prepare them and train an income model. A rerun skips the stages that are up to date."""
    outputs = OutputFolder.for_job(spark, "validate_prepare_train", output_dir)
    stages.validate(outputs, data_dir)
    stages.prepare(outputs)
    stages.train(outputs, Trainer(family, max_iterations, loss_tolerance))
    predictions = outputs.read_table("predictions").withColumnRenamed(
        CENSUS_TARGET, "label"
    )
    return predictions.select("line_id", "subset", "label", "probability", "predicted")


def pca_versus_original_models(
    spark: SparkSession,
    data_dir: str,
    components: int = 10,
    family: str = "linear",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Compare models trained on the original features and on principal components only, for each task type.

    The three models for a feature set are trained concurrently, so ``training_seconds`` is wall-clock time on a
    shared cluster.
    """
    people = census.with_targets(census.read_people(spark, data_dir))
    tasks = [
        census.TASKS[name] for name in ("high_earner", "work_sector", "predicted_age")
    ]
    df, feature_space, targets = split_and_fit(people, tasks, [0.7, 0.15])
    pca = PrincipalComponents.fit(people, feature_space, components)
    component_cols = [f"component_{i + 1}" for i in range(pca.count)]
    label_cols = [task.name for task in tasks]
    train_val_df = df.filter(col("subset") != "test").select(
        "subset", *label_cols, *feature_space.columns
    )
    projected = pca.with_scores(
        repartition_small_scan(train_val_df, feature_space.row_count)
    )
    examples = materialize(
        projected.select(
            *train_val_df.columns,
            *[col("scores")[i].alias(name) for i, name in enumerate(component_cols)],
        )
    )

    def run_trial(train_df: DataFrame, features: FeatureSpace, target: Target) -> tuple:
        start_time = time.perf_counter()
        model = fit_model(
            train_df, features, target, Trainer(family, max_iterations, loss_tolerance)
        )
        training_seconds = time.perf_counter() - start_time
        val_metrics = compute_metrics_by_group(
            model.with_truth(model.predict(subset(examples, "val"))), "subset"
        ).get("val", {})
        sizes = len(features.columns), target.rows("train"), target.rows("val")
        return (
            *sizes,
            *map(val_metrics.get, ("accuracy", "mse", "mae")),
            training_seconds,
        )

    results = []
    for feature_set, features in (
        ("original", feature_space),
        ("pca", FeatureSpace.fit(examples, component_cols, [])),
    ):
        train_df = encode_examples(subset(examples, "train"), features, label_cols)
        trials = run_concurrently(
            spark,
            *[partial(run_trial, train_df, features, target) for target in targets],
        )
        results += [
            (name, feature_set, *trial_metrics)
            for name, trial_metrics in zip(label_cols, trials, strict=True)
        ]
    ddl = (
        "task_name string, feature_set string, feature_count int, train_rows bigint, val_rows bigint, "
        "accuracy double, mse double, mae double, training_seconds double"
    )
    return create_local_df(spark, results, ddl)


def feature_importance_with_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    schema_version: str = "1.0",
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train an income model and return the original columns ranked by importance, with their business meaning.

    Saves the model with the column metadata and schema version, and the importances as JSON.
    """
    model = fit_income_model(
        census.read_people(spark, data_dir),
        Trainer(family, max_iterations, loss_tolerance),
    )
    catalog = read_table(spark, data_dir, "column_catalog")
    annotations = TableAnnotations.load(catalog, "census_people", model.space.columns)
    ranked = sorted(
        model.column_importances().items(), key=lambda pair: (-pair[1], pair[0])
    )
    outputs = OutputFolder.for_job(spark, "feature_importance_with_context", output_dir)
    outputs.write_record("feature_importances", dict(ranked))
    metadata = {name: annotations.metadata(name) for name in annotations.columns()}
    model.save(
        spark,
        outputs.new_version("model"),
        columns=metadata,
        schema_version=schema_version,
    )
    rows = [
        (
            name,
            importance,
            rank,
            *map(metadata.get(name, {}).get, ("description", "business_meaning")),
        )
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    ddl = "column_name string, importance double, importance_rank int, description string, business_meaning string"
    return create_local_df(spark, rows, ddl)


def fairness_constrained_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.02,
    max_fits: int = MAX_FITS,
    max_iterations: int = MAX_ITERATIONS,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Train the income model under demographic parity constraints on ancestry and sex.

    Compares the constrained and unconstrained models for each predefined split and sensitive group, and saves
    the constrained model. Raises without saving if the constraints are not met within ``max_fits`` fits.
    """
    people = census.read_people(spark, data_dir).filter(census.has_income_label())
    trainer = Trainer("linear", max_iterations, loss_tolerance)
    parity_fit = fit_with_parity(
        *prepare_income_training_data(people),
        CENSUS_SENSITIVE,
        tolerance,
        max_fits,
        trainer,
    )
    outputs = OutputFolder.for_job(spark, "fairness_constrained_training", output_dir)
    parity_fit.model.save(spark, outputs.new_version("model"), fits=parity_fit.fits)
    outputs.write_table("multipliers", parity_fit.multipliers)

    def build_model_report(name: str, model: TaskModel) -> DataFrame:
        group_metrics = build_parity_report(
            model, people, CENSUS_SENSITIVE, tolerance, ["split_name"]
        )
        return group_metrics.select(lit(name).alias("model_name"), "*")

    comparison = build_model_report("unconstrained", parity_fit.baseline).unionByName(
        build_model_report("constrained", parity_fit.model)
    )
    return comparison.withColumn(
        "within_allowance", F.abs("rate_gap") <= col("allowed_gap")
    )
