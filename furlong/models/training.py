"""Shared model utilities: the train/test cutoff, runner form features and model persistence."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.analytics.facts import with_meeting_columns
from furlong.cleaning.runners import parse_numeric_form
from furlong.operators.balance import skew_join
from furlong.sources.store import Store

CUTOFF = date(2023, 8, 1)

_RECORDS = ["career", "twelve_month", "track", "distance"]

# Form as published before the race. Rates are smoothed towards the average, so one win in one start is not 100%.
FORM_FEATURES = {
    "weight": "original_weight",
    "claim": "original_weight - adjusted_weight",
    "age": "age",
    "experience": "log1p(career_starts)",
    "career_win_rate": "(career_wins + 0.5) / (career_starts + 5D)",
    "career_place_rate": "(1.5D + career_wins + career_seconds + career_thirds) / (career_starts + 5D)",
    "year_win_rate": "(twelve_month_wins + 0.5) / (twelve_month_starts + 5D)",
    "track_win_rate": "(track_wins + 0.5) / (track_starts + 5D)",
    "distance_win_rate": "(distance_wins + 0.5) / (distance_starts + 5D)",
    "recent_finishes": "nullif(last10_wavg_pos, 0)",
    "last_finish": "nullif(last10_last_pos, 0)",
    "best_finish": "nullif(last10_best_pos, 0)",
    "earnings": "log1p(nullif(avg_earn, 0))",
    "stable_rider_rate": "nullif(tj_win_percent, 0)",
}


def runner_form(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Parse the columns needed by ``FORM_FEATURES`` and add each runner's race day and that day's ``season``."""
    return with_meeting_columns(
        parse_numeric_form(horse_results, records=_RECORDS).drop("season"), meetings
    )


def log_scale_features(features: Mapping[str, str]) -> list[str]:
    """Return an aliased SQL expression per feature that applies a signed log transform, which is linear near 0.

    No value is dropped or can overflow during fitting, and a change of unit only shifts or rescales the result.
    """
    return [
        f"sign(double({sql})) * log1p(abs(double({sql}))) AS {name}"
        for name, sql in features.items()
    ]


def with_field_means(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add ``field_<feature>``, the mean of each feature's non-null values over the runner's field."""
    means = df.groupBy(*group_cols).agg(
        *[F.expr(f"avg({name}) AS field_{name}") for name in features]
    )
    return skew_join(df, means, group_cols)


def with_feature_vector(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions into an MLlib ``features`` vector, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def save_model(store: Store, name: str, model: Model) -> None:
    """Save the model as the latest version of ``name``, retaining earlier versions."""
    model_dir = store.folder / "models" / name
    version_dir = model_dir / f"{max(map(int, model_dir.names()), default=0) + 1:06d}"
    model.save(version_dir.location)
    version_dir.create_file("_SAVED")


def load_model[M: Model](store: Store, name: str, model_class: type[M]) -> M | None:
    """Load the latest fully saved version of ``name``, or return None if none exists."""
    model_dir = store.folder / "models" / name
    saved_dirs = (
        model_dir / version
        for version in reversed(model_dir.names())
        if (model_dir / version / "_SAVED").exists()
    )
    return next(
        (model_class.load(version_dir.location) for version_dir in saved_dirs), None
    )
