"""Churn prediction for pharmacy customers."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import PHARMACY_COMPANY_CODES, REPORT_MONTH, TRAIN_DATE
from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide
from clientela.models.classifiers import (
    area_under_roc,
    fit_boosted_trees,
    save_model_version,
    with_score,
)
from clientela.models.history import (
    HISTORY_FEATURES,
    build_history_features,
    training_cutoffs,
)
from clientela.operators.rows import with_audit_columns
from clientela.plans.inputs import Inputs
from clientela.sources.control import literal_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea

# Customers count as churned after this many days without a purchase and are then excluded from scoring.
CHURN_INACTIVITY_DAYS = 90

DEMOGRAPHICS = ("age", "children")
FEATURES = (*HISTORY_FEATURES, *DEMOGRAPHICS, "usual_gap", "gaps_missed")


def build_churn_examples(inputs: Inputs, cutoffs: list[date], month: date) -> DataFrame:
    """Build the ``FEATURES`` and ``churned`` label, with one row per cutoff and customer active at that cutoff."""
    purchases = inputs.purchases().filter(
        F.col("company_id").isin(*PHARMACY_COMPANY_CODES)
    )
    history = build_history_features(
        purchases, ["id"], "transaction_date", "net", cutoffs, CHURN_INACTIVITY_DAYS
    )
    usual_gap = safe_divide(F.col("tenure") - F.col("recency"), F.col("days_365") - 1)
    derived = {
        "usual_gap": usual_gap,
        "gaps_missed": safe_divide("recency", usual_gap),
        "churned": F.isnull("days_to_next"),
    }
    active = (
        history.filter(F.col("recency") < CHURN_INACTIVITY_DAYS)
        .withColumns(derived)
        .drop("days_to_next")
    )
    return active.join(inputs.people(month, *DEMOGRAPHICS), "id", "left")


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    model_dir: str | None = None,
    score_date: date = TRAIN_DATE,
    month: date = REPORT_MONTH,
    min_auc: float = 0.78,
    training_months: int = 9,
) -> DataFrame:
    """Train the churn model on earlier cutoffs, score the customers active on ``score_date``, and evaluate it.

    The training set includes every customer active at any of the last ``training_months`` month ends whose labels
    are known as of ``score_date``.

    Scores are computed with the reloaded saved model and are always published. The model is registered in
    ``model_registry`` only if its ROC AUC against the actual outcomes exceeds ``min_auc``.
    """
    warehouse = Warehouse.open(spark, database)
    cutoffs = [
        score_date,
        *training_cutoffs(score_date, CHURN_INACTIVITY_DAYS, training_months),
    ]
    with StagingArea(spark) as staging:
        examples = staging.keep(
            build_churn_examples(Inputs(spark, data_dir), cutoffs, month)
        )
        is_scoring_row = F.col("cutoff") == score_date
        model = fit_boosted_trees(
            examples.filter(~is_scoring_row), FEATURES, F.col("churned")
        )
        model_path = save_model_version(
            model, model_dir or warehouse.model_folder(), f"churn-{score_date}"
        )
        scored = with_score(
            PipelineModel.load(model_path), examples.filter(is_scoring_row)
        )
        scored = staging.keep(scored.select("id", "score", "churned"))

        auc = area_under_roc(scored, "churned")
        accepted = auc is not None and auc > min_auc
        if accepted:
            schema = "model string, score_date date, path string, auc double"
            registry_entry = literal_table(
                spark, [("pharmacy_churn", score_date, model_path, auc)], schema
            )
            warehouse.table("model_registry").append(
                with_audit_columns(registry_entry, "ticket_lines")
            )
        evaluation_columns = alias_columns(
            auc=F.lit(auc).cast("double"), accepted=F.lit(accepted)
        )
        return warehouse.publish(
            "churn_scores", scored.select("*", *evaluation_columns)
        )
