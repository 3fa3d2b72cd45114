"""Estimate the income class of every active customer, training on those who declared their income to the bank."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import (
    CAPITAL_REGIONS,
    DIGITAL,
    REPORT_MONTH,
    RETAIL_GROUPS,
    RUN_DATE,
)
from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.labels import clean_label, map_values
from clientela.functions.numbers import to_flag, holds, percent, safe_divide, total
from clientela.functions.parsing import parse_amount
from clientela.models.classifiers import (
    fit_multinomial,
    save_model_version,
    with_predicted_class,
)
from clientela.operators.integrity import FAILED, PASSED
from clientela.operators.joins import join_totals, join_snapshots
from clientela.operators.rows import with_audit_columns
from clientela.operators.segments import with_quantile_scores
from clientela.plans.attributes.finance import CREDIT_TYPES, POLICY_TYPES
from clientela.plans.inputs import CREDIT, INSURANCE, Inputs, latest_contract_month
from clientela.sources.control import to_local_dataframe, literal_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea, materialize

log = logging.getLogger(__name__)

# Quintiles of declared income, highest first. The socioeconomic grade in the demographics uses the same letters.
INCOME_CLASSES = ("A", "B", "C", "D", "E")

# Priority of an income declaration by source; higher is more reliable.
SOURCE_PRIORITY = {"payroll": 3, "application": 2, "survey": 1}

_NON_FEATURE_COLUMNS = ("id", "sandbox_id", "known_class")


class MissingSourceError(RuntimeError):
    """Raised when a source has no rows for the month, which would leave its features missing from every estimate."""


def check_sources(inputs: Inputs, warehouse: Warehouse, month: date) -> None:
    """Record whether each source has rows for the month, and raise ``MissingSourceError`` if any is empty."""
    period = Period.trailing(month, 1)
    contract_month = latest_contract_month(month)
    sources = {
        "demographics": inputs.people(month),
        "retail": inputs.retail_lines(period),
        "cards": inputs.terminal_payments(period),
        "credit": inputs.contracts(contract_month, kind=CREDIT),
        "insurance": inputs.contracts(contract_month, kind=INSURANCE),
    }
    missing = [name for name, df in sources.items() if df.isEmpty()]
    results = [(month, name, FAILED if name in missing else PASSED) for name in sources]
    results = literal_table(
        inputs.spark, results, "process_date date, source string, status string"
    )
    warehouse.table("income_source_checks").append(
        with_audit_columns(results.coalesce(1), "income_estimation")
    )
    if missing:
        raise MissingSourceError(f"no rows for {month} in: {', '.join(missing)}")


def get_declared_incomes(inputs: Inputs, as_of_date: date) -> DataFrame:
    """Return each person's ``monthly_income``, choosing among positive, parseable declarations by priority, then recency.

    Ties resolve to the lowest amount, because the most common error is an annual figure reported as monthly.
    """
    income = parse_amount("monthly_income")
    declarations = inputs.table("income_declarations").filter(
        (F.col("declared_date") <= as_of_date) & (income > 0)
    )
    sort_keys = alias_columns(
        trust=map_values("source", SOURCE_PRIORITY, 0),
        declared_date="declared_date",
        smallness=-income,
    )
    negated_income = F.max(F.struct(*sort_keys))["smallness"]
    return (
        declarations.dropna(subset=["id"])
        .groupBy("id")
        .agg((-negated_income).alias("monthly_income"))
    )


def build_income_features(inputs: Inputs, month: date, incomes: DataFrame) -> DataFrame:
    """Build features and the ``known_class`` label for valid customers with a purchase or card payment in the last year."""
    year = Period.trailing(month)
    quintiles = with_quantile_scores(incomes, {"fifth": "monthly_income"})
    people = inputs.people(
        month,
        "sandbox_id",
        "income_level",
        "age",
        "children",
        "region",
        valid_only=True,
    )
    demographic_flags = alias_columns(
        **{
            f"grade_{grade}": to_flag(clean_label("income_level") == grade)
            for grade in INCOME_CLASSES
        },
        in_capital=to_flag(clean_label("region").isin(*CAPITAL_REGIONS)),
    )
    retail_aggs = alias_columns(
        **{
            f"{group}_amount": total("gross", F.col("company_group") == group)
            for group in RETAIL_GROUPS
        },
        digital_amount=total("gross", F.col("channel_class") == DIGITAL),
        lines=F.count("*"),
        avg_line=safe_divide(total("gross"), F.count("*")),
    )
    card_aggs = alias_columns(
        card_amount=total("paid"),
        card_payments=F.count("*"),
        max_card_payment=F.max("paid"),
    )
    balance_aggs = {
        f"{kind}_balance": total("balance", F.col("product_type") == kind)
        for kind in CREDIT_TYPES + POLICY_TYPES
    }
    sources = [
        quintiles.select(
            "id", (len(INCOME_CLASSES) - F.col("fifth")).alias("known_class")
        ),
        inputs.retail_lines(year).groupBy("id").agg(*retail_aggs),
        inputs.terminal_payments(year).groupBy("id").agg(*card_aggs),
        inputs.contracts(latest_contract_month(month))
        .groupBy("id")
        .agg(*alias_columns(**balance_aggs)),
    ]
    customers = join_snapshots(
        people.select("id", "sandbox_id", "age", "children", *demographic_flags),
        sources,
    )
    return customers.filter(F.isnotnull("lines") | F.isnotnull("card_payments"))


def income_estimation(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    model_dir: str | None = None,
    month: date = REPORT_MONTH,
    min_coverage_pct: float = 90.0,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate each active customer's income class and publish the month's estimates under surrogate ids.

    The model is trained on 80% of the customers who declared an income by ``run_date``, and ``accuracy`` is measured
    on the remaining holdout. ``coverage_pct`` is the share of active customers with a surrogate id; the others are
    excluded. Estimates are always returned, but ``published`` only if coverage reaches ``min_coverage_pct`` and the model
    beats ``baseline_accuracy``, the share of the majority class. Every run is logged in ``income_runs``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    check_sources(inputs, warehouse, month)
    label = F.col("known_class")
    is_holdout = F.pmod(F.xxhash64("id"), 5) == 0
    with StagingArea(spark) as staging:
        customers = staging.keep(
            build_income_features(
                inputs, month, staging.keep(get_declared_incomes(inputs, run_date))
            )
        )
        feature_cols = customers.drop(*_NON_FEATURE_COLUMNS).columns
        model = fit_multinomial(
            customers.filter(label.isNotNull() & ~is_holdout), feature_cols, label
        )
        model_path = save_model_version(
            model, model_dir or warehouse.model_folder(), f"income-{month}"
        )
        is_correct = F.when(
            is_holdout,
            F.get(F.lit(list(INCOME_CLASSES)), label) == F.col("income_class"),
        )
        scored = staging.keep(
            with_predicted_class(
                PipelineModel.load(model_path),
                customers,
                INCOME_CLASSES,
                "income_class",
            )
        )
        coverage = percent(F.count("sandbox_id"), F.count("*"))
        class_counts = [
            F.count_if(is_holdout & (label == class_index))
            for class_index in range(len(INCOME_CLASSES))
        ]
        accuracy = F.avg(is_correct.cast("int"))
        baseline = safe_divide(F.greatest(*class_counts), F.count(is_correct))
        should_publish = holds((coverage >= min_coverage_pct) & (accuracy > baseline))
        metrics = alias_columns(
            accuracy=accuracy,
            baseline_accuracy=baseline,
            coverage_pct=coverage,
            published=should_publish,
        )
        run_summary = to_local_dataframe(
            scored.agg(F.lit(month).alias("process_date"), *metrics), 1, "summaries"
        )
        estimates = scored.dropna(subset=["sandbox_id"]).select(
            "sandbox_id", "income_class", "probability"
        )
        estimates = materialize(join_totals(estimates, run_summary, []))

    warehouse.table("income_runs").append(
        with_audit_columns(
            run_summary.withColumn("model_path", F.lit(model_path)), "income_estimation"
        )
    )
    if run_summary.first().published:
        table = warehouse.table(
            "income_estimates", ["process_date"], cluster_by=["sandbox_id"]
        )
        table.replace_partitions(
            estimates.select(
                "sandbox_id", "income_class", "probability", "process_date"
            )
        )
    else:
        log.warning(
            "income estimates are not published, for their coverage or accuracy: %s",
            run_summary.first().asDict(),
        )
    return estimates
