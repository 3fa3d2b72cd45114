"""Monthly purchase predictions: a calibrated probability and an expected price, per division and in total.

Earlier month ends with known labels are split chronologically into training, calibration and holdout sets. The holdout
is excluded from the classifiers, their calibration and the price model, so it evaluates the predictions as served.
Models are persisted, so later months can be scored and evaluated in the same way without retraining.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import product
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.business import TRAIN_DATE
from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide
from clientela.functions.parsing import read_number
from clientela.models import prices
from clientela.models.calibration import CalibratedClassifier, calibration_errors
from clientela.models.classifiers import fit_logistic, new_version_path
from clientela.models.history import (
    HISTORY_FEATURES,
    build_history_features,
    training_cutoffs,
)
from clientela.models.recommender import NoModelsError
from clientela.operators.rows import union_all, with_audit_columns
from clientela.plans.inputs import Inputs
from clientela.plans.predictions.propensity import (
    FEATURES,
    HORIZON_DAYS,
    bought_within,
    division_purchases,
    build_propensity_examples,
)
from clientela.session import map_concurrently, run_concurrently
from clientela.sources.control import literal_table
from clientela.sources.warehouse import Table, Warehouse
from clientela.sources.workspace import StagingArea

# A row covers either one division or all divisions. Each scope has its own features and models.
FEATURES_BY_SCOPE = {"DIVISION": FEATURES, "TOTAL": HISTORY_FEATURES}

OUTPUT_COLUMNS = (
    "id",
    "division",
    "horizon_days",
    "probability",
    "bought",
    "expected_price",
    "observed_price",
)

_MODEL_REGISTRY_SCHEMA = """
    trained_on date, last_cutoff date, classifiers array<struct<scope: string, horizon_days: int, path: string>>,
    price_model map<string, double>"""


@dataclass(frozen=True)
class TrainingSplit:
    """Number of month ends in the training, calibration and holdout sets, in chronological order."""

    training: int = 6
    calibration: int = 3
    held_out: int = 2

    def split(
        self, cutoffs: Collection[date]
    ) -> tuple[list[date], list[date], list[date]]:
        """Split the cutoffs into the three sets. A short history shrinks them; a single month is reused for calibration."""
        newest_first = sorted(cutoffs, reverse=True)
        holdout_end = min(self.held_out, len(cutoffs) // 3)
        train_start = holdout_end + min(
            self.calibration, (len(cutoffs) - holdout_end) // 2
        )
        return (
            newest_first[train_start:],
            newest_first[holdout_end:train_start] or newest_first[train_start:],
            newest_first[:holdout_end],
        )


def build_purchase_examples(
    inputs: Inputs, staging: StagingArea, cutoffs: list[date]
) -> DataFrame:
    """Build purchase and price features and labels per cutoff, customer active in the prior year and ``scope``."""
    gross = read_number("product_item_gross_amount")
    quantity = read_number("product_item_quantity")
    unit_price = F.when(
        (gross > 0) & (quantity > 0), safe_divide(gross, quantity)
    ).alias("price")
    lines = staging.keep(
        division_purchases(inputs).select(
            "id", "division", "transaction_date", "net", unit_price
        )
    )
    totals = build_history_features(
        lines, ["id"], "transaction_date", "net", cutoffs, max(HORIZON_DAYS)
    )
    examples = build_propensity_examples(lines, staging, cutoffs)
    examples = examples.unionByName(
        totals.dropna(subset=["recency"]), allowMissingColumns=True
    )
    examples = examples.withColumn(
        "scope", F.when(F.isnull("division"), "TOTAL").otherwise("DIVISION")
    )
    return prices.with_price_history(
        examples, lines, "division", cutoffs, HORIZON_DAYS, staging
    )


@dataclass(frozen=True)
class PurchaseModels:
    """Models from one training run, fitted on month ends up to ``last_cutoff`` using lines up to ``trained_on``.

    Holds a classifier for each scope and horizon, and the coefficients of the price model.
    """

    trained_on: date
    last_cutoff: date
    classifiers: Mapping[tuple[str, int], CalibratedClassifier]
    price_model: Mapping[str, float]

    def register(self, registry: Table) -> None:
        """Register the saved models in a single row, so that an interrupted training run is never served."""
        paths = [
            (*task, classifier.path) for task, classifier in self.classifiers.items()
        ]
        entry = self.trained_on, self.last_cutoff, paths, self.price_model
        registry.append(
            with_audit_columns(
                literal_table(registry.spark, [entry], _MODEL_REGISTRY_SCHEMA),
                "ticket_lines",
            )
        )

    @classmethod
    def load(cls, registry: Table, trained_on: date) -> Self:
        """Load the latest models registered for ``trained_on``; raise ``NoModelsError`` if no run completed."""
        matches_date = F.col("trained_on") == trained_on
        entry = (
            registry.exists()
            and registry.read()
            .filter(matches_date)
            .orderBy(F.desc("load_date"))
            .first()
        )
        if not entry:
            raise NoModelsError(f"{registry.name} has no training for {trained_on}")
        paths = {(scope, days): path for scope, days, path in entry.classifiers}
        classifiers = map_concurrently(
            registry.spark, CalibratedClassifier.load, paths.values()
        )
        price_model = {
            feature: entry.price_model[feature] for feature in prices.PRICE_FEATURES
        }
        return cls(
            trained_on,
            entry.last_cutoff,
            dict(zip(paths, classifiers, strict=True)),
            price_model,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Predict the probability and expected price per horizon for each row from ``build_purchase_examples``."""
        scored = {
            scope: examples.filter(F.col("scope") == scope)
            for scope in FEATURES_BY_SCOPE
        }
        for (scope, days), classifier in self.classifiers.items():
            scored[scope] = classifier.apply(
                scored[scope], f"score_{days}", f"probability_{days}"
            )
        return _unpivot_horizons(union_all(scored.values()), self.price_model)


def train_purchase_models(
    examples: DataFrame,
    train_cutoffs: list[date],
    calibration_cutoffs: list[date],
    trained_on: date,
    model_dir: str,
    staging: StagingArea,
) -> PurchaseModels:
    """Fit and calibrate the models on the given cutoffs, and save them as new versions in ``model_dir``."""
    spark = examples.sparkSession
    cutoff = F.col("cutoff")
    tasks = list(product(FEATURES_BY_SCOPE, HORIZON_DAYS))

    def fit(task: tuple[str, int]) -> CalibratedClassifier:
        scope, days = task
        scope_examples = examples.filter(F.col("scope") == scope)
        label = bought_within(days)
        model = fit_logistic(
            scope_examples.filter(cutoff.isin(train_cutoffs)),
            FEATURES_BY_SCOPE[scope],
            label,
        )
        path = new_version_path(
            model_dir, f"purchases-{trained_on}-{scope.lower()}-{days}d"
        )
        return CalibratedClassifier.of(
            model, scope_examples.filter(cutoff.isin(calibration_cutoffs)), label, path
        )

    classifiers, price_model = run_concurrently(
        spark,
        lambda: map_concurrently(spark, fit, tasks),
        lambda: _fit_price_model(
            examples.filter(cutoff.isin(train_cutoffs + calibration_cutoffs)), staging
        ),
    )
    return PurchaseModels(
        trained_on,
        max(calibration_cutoffs),
        dict(zip(tasks, classifiers, strict=True)),
        price_model,
    )


def _fit_price_model(examples: DataFrame, staging: StagingArea) -> dict[str, float]:
    """Fit one price model for all scopes and horizons, since short horizons have too few purchases to fit separately."""
    observed_price = F.explode(
        F.array_compact(F.array(*(f"observed_price_{days}" for days in HORIZON_DAYS)))
    )
    train_df = staging.keep(
        examples.select(
            *prices.PRICE_FEATURES, "median_price", observed_price.alias("observed")
        )
    )
    return prices.fit_median_regression(
        train_df, prices.PRICE_FEATURES, F.col("observed") - F.col("median_price")
    )


def _unpivot_horizons(
    scored: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Unpivot to a row per horizon, making probabilities non-decreasing with horizon and the total at least any division's."""

    def monotonic_probability(days: int) -> Column:
        running_max = F.array_max(
            F.array(
                *(
                    f"probability_{horizon}"
                    for horizon in HORIZON_DAYS
                    if horizon <= days
                )
            )
        )
        return F.when(
            F.isnull("division"),
            F.max(running_max).over(Window.partitionBy("id", "cutoff")),
        ).otherwise(running_max)

    horizon_fields = (
        alias_columns(
            horizon_days=F.lit(days),
            score=f"score_{days}",
            probability=f"ordered_{days}",
            bought=bought_within(days),
            observed_price=f"observed_price_{days}",
        )
        for days in HORIZON_DAYS
    )
    # Apply the window before exploding by horizon, so each row is shuffled and sorted only once.
    predictions = scored.withColumn(
        "expected_price", prices.expected_price(coefficients)
    )
    predictions = predictions.withColumns(
        {f"ordered_{days}": monotonic_probability(days) for days in HORIZON_DAYS}
    )
    exploded_horizons = F.inline(
        F.array(*(F.struct(*fields) for fields in horizon_fields))
    )
    return predictions.select(
        "id",
        "division",
        "scope",
        "cutoff",
        "mean_price",
        "expected_price",
        exploded_horizons,
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the probability and price errors per scope and horizon, each alongside its baseline.

    ``probability_error`` and ``score_error`` are the expected calibration errors after and before calibration.
    ``price_error`` and ``mean_price_error`` are the mean absolute errors of the model and of the division's mean price.
    """
    group_cols = ["scope", "horizon_days"]
    observed_price = F.col("observed_price")
    errors = predictions.groupBy(*group_cols).agg(
        *alias_columns(
            held_out=F.sort_array(F.collect_set("cutoff")),
            rows=F.count("*"),
            priced_rows=F.count(observed_price),
        ),
        F.avg(F.abs(F.col("expected_price") - observed_price)).alias("price_error"),
        F.avg(F.abs(F.col("mean_price") - observed_price)).alias("mean_price_error"),
    )
    for probability_col in ("probability", "score"):
        errors = errors.join(
            calibration_errors(predictions, group_cols, probability_col, "bought"),
            group_cols,
        )
    return errors


def expected_purchase_price(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    model_dir: str | None = None,
    score_date: date = TRAIN_DATE,
    months: TrainingSplit = TrainingSplit(),
    trained_on: date | None = None,
) -> DataFrame:
    """Store each customer's calibrated probability of buying within 7, 30 and 90 days, and their expected price.

    A null ``division`` covers all their department-store purchases. Training uses no data after ``score_date``;
    ``bought`` and ``observed_price`` (mean unit price) are the outcomes observed since. The month is overwritten in
    ``purchase_predictions``, and the errors on holdout months are appended to ``purchase_prediction_errors``.

    Each training run is registered in ``purchase_models``. Pass an earlier run's score date as ``trained_on`` to reuse
    its models without retraining. Their errors on the latest labeled months then show whether they have degraded.
    """
    if trained_on and trained_on > score_date:
        raise ValueError(
            f"the models of {trained_on} know what happened after {score_date}"
        )
    warehouse = Warehouse.open(spark, database)
    registry = warehouse.table("purchase_models")
    models = PurchaseModels.load(registry, trained_on) if trained_on else None
    num_fit_months = 0 if models else months.training + months.calibration
    labeled_cutoffs = training_cutoffs(
        score_date, max(HORIZON_DAYS), num_fit_months + months.held_out
    )
    with StagingArea(spark) as staging:
        examples = build_purchase_examples(
            Inputs(spark, data_dir), staging, [score_date, *labeled_cutoffs]
        )
        examples, metrics = staging.keep_and_measure(
            examples, cutoffs=F.collect_set("cutoff")
        )
        if not models:
            train_cutoffs, calibration_cutoffs, _ = months.split(
                set(metrics["cutoffs"]) - {score_date}
            )
            output_dir = model_dir or warehouse.model_folder()
            models = train_purchase_models(
                examples,
                train_cutoffs,
                calibration_cutoffs,
                score_date,
                output_dir,
                staging,
            )
            models.register(registry)
        predictions = staging.keep(
            models.predict(examples.filter(F.col("cutoff") > models.last_cutoff))
        )
        return _publish_predictions(warehouse, predictions, models, score_date)


def _publish_predictions(
    warehouse: Warehouse,
    predictions: DataFrame,
    models: PurchaseModels,
    score_date: date,
) -> DataFrame:
    """Write and return the predictions for ``score_date``, and append the error metrics for earlier cutoffs."""
    table = warehouse.customer_table("purchase_predictions")
    month = score_date.replace(day=1)
    date_cols = alias_columns(
        score_date=F.lit(score_date), trained_on=F.lit(models.trained_on)
    )
    is_current = F.col("cutoff") == score_date
    current = predictions.filter(is_current).select(
        *OUTPUT_COLUMNS, *date_cols, F.lit(month).alias("process_date")
    )
    table.replace_partitions(with_audit_columns(current, "ticket_lines"), [(month,)])
    price_model = F.struct(
        *(F.lit(value).alias(feature) for feature, value in models.price_model.items())
    )
    errors = compute_prediction_errors(predictions.filter(~is_current)).select(
        "*", *date_cols, price_model.alias("price_model")
    )
    warehouse.table("purchase_prediction_errors").append(
        with_audit_columns(errors, "ticket_lines")
    )
    return table.read([(month,)]).select(*OUTPUT_COLUMNS)
