"""Score each department-store customer's short-term purchase propensity by division."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import DEPARTMENT_STORE_COMPANY_CODE, TRAIN_DATE
from clientela.functions import alias_columns
from clientela.functions.numbers import holds, safe_divide
from clientela.models.classifiers import fit_logistic, save_model_version, with_score
from clientela.models.history import (
    HISTORY_FEATURES,
    YEAR_DAYS,
    build_history_features,
    training_cutoffs,
)
from clientela.operators.joins import skew_join
from clientela.operators.rows import with_suffix
from clientela.operators.segments import with_score_priority
from clientela.plans.inputs import PRODUCT_KEY, Inputs
from clientela.session import map_concurrently
from clientela.sources.warehouse import Table, Warehouse
from clientela.sources.workspace import StagingArea

HORIZON_DAYS = (7, 30, 90)

# The customer's purchase history at division and store level, plus the division's popularity.
FEATURES = (
    *HISTORY_FEATURES,
    *(f"{name}_store" for name in HISTORY_FEATURES),
    "division_reach",
)


def division_purchases(inputs: Inputs) -> DataFrame:
    """Return department-store purchase lines for products that have a ``division``."""
    divisions = (
        inputs.products("jq1_value")
        .select(*PRODUCT_KEY, F.upper("jq1_value").alias("division"))
        .dropna()
    )
    return skew_join(
        inputs.purchases().filter(F.col("company_id") == DEPARTMENT_STORE_COMPANY_CODE),
        divisions,
        PRODUCT_KEY,
        "inner",
    )


def build_propensity_examples(
    lines: DataFrame, staging: StagingArea, cutoffs: list[date]
) -> DataFrame:
    """Build a row per cutoff for every pair of customer and division active in the prior year, purchased or not."""
    daily_sales = staging.keep(
        lines.groupBy("id", "division", "transaction_date").agg(
            F.sum("net").alias("net")
        )
    )

    def build_history(*keys: str) -> DataFrame:
        return build_history_features(
            daily_sales, keys, "transaction_date", "net", cutoffs, max(HORIZON_DAYS)
        )

    division_history = staging.keep(build_history("id", "division"))
    customers = build_history("id").dropna(subset=["recency"]).drop("days_to_next")
    # One entry per cutoff and division. Divisions are the top of the product hierarchy, so this does not grow with sales.
    buyer_counts = (
        division_history.dropna(subset=["recency"])
        .groupBy("cutoff", "division")
        .agg(F.count("*").alias("buyers"))
    )
    active_divisions = buyer_counts.groupBy("cutoff").agg(
        *alias_columns(
            divisions=F.collect_list(F.struct("division", "buyers")),
            most_buyers=F.max("buyers"),
        )
    )
    # Do all joins before exploding customers by division, so the exploded rows are never shuffled.
    entries = F.collect_list(
        F.struct("division", F.struct(*HISTORY_FEATURES, "days_to_next"))
    )
    histories = division_history.groupBy("id", "cutoff").agg(
        F.map_from_entries(entries).alias("histories")
    )
    customers = with_suffix(customers, "_store", ["id", "cutoff"]).join(
        histories, ["id", "cutoff"], "left"
    )
    candidates = skew_join(
        customers, staging.keep(active_divisions), ["cutoff"], "inner"
    ).select("*", F.inline("divisions"))
    division_cols = alias_columns(
        division_reach=safe_divide("buyers", "most_buyers"),
        own=F.try_element_at("histories", "division"),
    )
    examples = (
        candidates.select("*", *division_cols)
        .select("*", "own.*")
        .fillna(YEAR_DAYS, "recency")
    )
    return examples.select("id", "division", "cutoff", *FEATURES, "days_to_next")


def bought_within(days: int) -> Column:
    """Return whether an example's next purchase occurred within ``days`` days of its cutoff."""
    return holds(F.col("days_to_next") <= days)


def purchase_scores(warehouse: Warehouse) -> Table:
    """Return the purchase scores table, partitioned by score date and horizon."""
    return warehouse.table(
        "purchase_scores",
        partition_by=["score_date", "horizon_days"],
        cluster_by=["id"],
    )


def store_purchase_scores(
    inputs: Inputs,
    warehouse: Warehouse,
    score_date: date,
    horizons: Sequence[int],
    training_months: int,
    model_dir: str | None = None,
) -> None:
    """Train and save a model per horizon, then overwrite the score partitions for ``score_date`` and ``horizons``."""
    model_dir = model_dir or warehouse.model_folder()
    cutoffs = [
        score_date,
        *training_cutoffs(score_date, max(horizons), training_months),
    ]
    is_score_date = F.col("cutoff") == score_date
    with StagingArea(inputs.spark) as staging:
        examples = staging.keep(
            build_propensity_examples(division_purchases(inputs), staging, cutoffs)
        )

        def fit(days: int) -> PipelineModel:
            model = fit_logistic(
                examples.filter(~is_score_date), FEATURES, bought_within(days)
            )
            return PipelineModel.load(
                save_model_version(model, model_dir, f"propensity-{days}d-{score_date}")
            )

        scored, horizon_structs = examples.filter(is_score_date), []
        for days, model in zip(
            horizons, map_concurrently(inputs.spark, fit, horizons), strict=True
        ):
            scored = with_score(model, scored, f"score_{days}")
            fields = alias_columns(
                horizon_days=F.lit(days),
                score=f"score_{days}",
                bought=bought_within(days),
            )
            horizon_structs.append(F.struct(*fields))
        scores = scored.select(
            "id",
            "division",
            F.col("cutoff").alias("score_date"),
            F.inline(F.array(*horizon_structs)),
        )
        scores = with_score_priority(scores, ["id", "horizon_days"], "division")
        purchase_scores(warehouse).replace_partitions(
            scores, [(score_date, days) for days in horizons]
        )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    model_dir: str | None = None,
    score_date: date = TRAIN_DATE,
    training_months: int = 6,
) -> DataFrame:
    """Score and store each customer's propensity to buy in each division within 7, 30 and 90 days of ``score_date``.

    Models are trained on all customers at the last ``training_months`` month ends whose labels were known on that date.
    ``bought`` is the outcome observed since; each customer's top-scoring division sets their contact ``priority``.
    """
    warehouse = Warehouse.open(spark, database)
    store_purchase_scores(
        Inputs(spark, data_dir),
        warehouse,
        score_date,
        HORIZON_DAYS,
        training_months,
        model_dir,
    )
    scores = purchase_scores(warehouse).read(
        [(score_date, days) for days in HORIZON_DAYS]
    )
    return scores.select(
        "id", "division", "horizon_days", "score", "bought", "is_likeliest", "priority"
    )
