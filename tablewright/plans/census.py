"""Census features and nine derived targets, shared by the feature, PCA and training jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tablewright.functions.derive import (
    bin_right_closed,
    flag,
    map_values,
    min_max_scale,
)
from tablewright.functions.draws import DEFAULT_SEED, add_gaussian_noise
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.targets import Task
from tablewright.sources.tables import (
    CENSUS_CATEGORICAL,
    CENSUS_NUMERIC,
    CENSUS_TARGET,
    read_table,
)

KEY_COL = "person_id"
AGE_COL = "n_feature_0"
EDUCATION_COL = "c_feature_1"
EDUCATION_NUMBER_COL = "n_feature_2"
CAPITAL_GAIN_COL = "n_feature_3"
CAPITAL_LOSS_COL = "n_feature_4"

SENIOR_AGE = 50
DEGREE_EDUCATION_NUMBER = 13

# Education labels that map to each work sector and education tier.
WORK_SECTORS = {
    "Manual": ("1st-4th", "5th-6th", "7th-8th"),
    "Service": ("Preschool", "9th", "10th", "11th", "12th", "HS-grad"),
    "Administrative": ("Some-college",),
    "Technical": ("Assoc-voc", "Assoc-acdm"),
    "Professional": ("Bachelors", "Prof-school"),
    "Management": ("Masters",),
    "Research": ("Doctorate",),
}
EDUCATION_TIERS = {
    "Intermediate": ("Some-college", "Assoc-voc", "Assoc-acdm"),
    "Advanced": ("Bachelors",),
    "Expert": ("Masters", "Prof-school", "Doctorate"),
}

# Edges and labels of the age bins.
FIVE_AGE_GROUPS = (0, 25, 35, 50, 65, 100), (
    "Young",
    "Adult",
    "Middle",
    "Senior",
    "Elderly",
)
FOUR_AGE_GROUPS = (0, 30, 45, 60, 100), ("Young", "Adult", "Middle", "Senior")

INCOME_TASK = Task("high_income", "binary", CENSUS_TARGET)
TASKS = {
    task.name: task
    for task in (
        Task("is_senior", "binary"),
        Task("high_earner", "binary"),
        Task("highly_educated", "binary"),
        Task("education_years", "regression"),
        Task("predicted_age", "regression"),
        Task("capital_score", "regression"),
        Task("work_sector", "categorical"),
        Task("age_group", "categorical"),
        Task("education_tier", "categorical"),
    )
}
CLASSIFICATION_TASKS = [
    task for task in TASKS.values() if task.task_type != "regression"
]

# Feature columns that cause target leakage: the target is derived from them, or they encode the same information.
TARGET_SOURCES = {
    "is_senior": (AGE_COL,),
    "highly_educated": (EDUCATION_COL, EDUCATION_NUMBER_COL),
    "education_years": (EDUCATION_COL, EDUCATION_NUMBER_COL),
    "predicted_age": (AGE_COL,),
    "capital_score": (CAPITAL_GAIN_COL, CAPITAL_LOSS_COL),
    "work_sector": (EDUCATION_COL, EDUCATION_NUMBER_COL),
    "age_group": (AGE_COL,),
    "education_tier": (EDUCATION_COL, EDUCATION_NUMBER_COL),
}


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_people")


def fit_feature_space(people_df: DataFrame) -> FeatureSpace:
    """Fit the census feature space, one-hot encoding every category."""
    return FeatureSpace.fit(people_df, CENSUS_NUMERIC, CENSUS_CATEGORICAL)


def has_income_label() -> Column:
    return col(CENSUS_TARGET).isin(0, 1)


def with_targets(
    people_df: DataFrame,
    education_noise: float = 0.8,
    age_noise: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a target column for each task in ``TASKS``. Catalyst prunes the columns a job doesn't use."""
    age = col(AGE_COL)
    education = col(EDUCATION_COL)
    capital = col(CAPITAL_GAIN_COL).cast("bigint") + col(CAPITAL_LOSS_COL)
    capital_bounds = people_df.agg(array(F.min(capital), F.max(capital))).scalar()
    return people_df.withColumns(
        {
            "is_senior": flag(age >= SENIOR_AGE),
            "high_earner": flag(col(CENSUS_TARGET) == 1),
            "highly_educated": flag(
                col(EDUCATION_NUMBER_COL) >= DEGREE_EDUCATION_NUMBER
            ),
            "education_years": add_gaussian_noise(
                col(EDUCATION_NUMBER_COL), KEY_COL, education_noise, "education", seed
            ),
            "predicted_age": add_gaussian_noise(age, KEY_COL, age_noise, "age", seed),
            "capital_score": min_max_scale(
                capital, capital_bounds[0], capital_bounds[1]
            ),
            "work_sector": map_values(education, WORK_SECTORS, "Other"),
            "age_group": bin_right_closed(age, *FIVE_AGE_GROUPS),
            "education_tier": map_values(education, EDUCATION_TIERS, "Basic"),
        }
    )
