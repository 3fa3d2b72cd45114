"""Build the monthly table of customer attributes that are inferred from purchases rather than declared."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import DIGITAL, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.labels import bucketize, clean_label
from clientela.functions.numbers import coalesce_zero, total
from clientela.models.traits import (
    BIAS_FEATURE,
    out_of_fold_mode,
    infer_classes,
    fold_id,
)
from clientela.operators.joins import join_snapshots, skew_join
from clientela.operators.ranking import top_label
from clientela.operators.rows import with_audit_columns
from clientela.plans.attributes.history import overwrite_months
from clientela.plans.inputs import Inputs
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea

# The lower bound of each age band, and the maximum valid age.
AGE_BANDS = {
    0: "0-17",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-54",
    55: "55-64",
    65: "65+",
}
MAX_AGE = 110

CLASSES = {"gender": ("F", "M"), "age_band": tuple(AGE_BANDS.values())}
HOME_COLUMNS = ("region", "district")
TRAITS = (*HOME_COLUMNS, *CLASSES)
ATTRIBUTES = (*TRAITS, "group_lover", "delivery_lover")

# Weight of a day at a district's stores relative to a day at its external merchants. Stores are the stronger signal
# because people shop near home but pay by card anywhere.
STORE_DAY_WEIGHT = 5


def _clean_home_columns() -> list[Column]:
    return [clean_label(name, default=None).alias(name) for name in HOME_COLUMNS]


def _feature_tokens(prefix: str, *columns: str) -> Column:
    tokens = (
        F.concat(F.lit(f"{prefix} {name}: "), clean_label(name, default=None))
        for name in columns
    )
    return F.array_compact(F.array(F.lit(BIAS_FEATURE), *tokens)).alias("signs")


def get_declared_traits(inputs: Inputs, month: date) -> DataFrame:
    """Return each person's ``TRAITS`` from the month's demographics, with blank or invalid values set to null."""
    gender = clean_label("gender")
    trait_cols = alias_columns(
        gender=F.when(gender.isin(*CLASSES["gender"]), gender),
        age_band=bucketize(F.when(F.col("age") <= MAX_AGE, F.col("age")), AGE_BANDS),
    )
    return inputs.people(month, *HOME_COLUMNS, "gender", "age").select(
        "id", *_clean_home_columns(), *trait_cols
    )


def _spend_transactions(inputs: Inputs, period: Period) -> DataFrame:
    """Union ticket lines (``in_group``) and external card payments, with locations and feature tokens (``signs``)."""
    lines = inputs.with_places(
        inputs.with_products(inputs.lines(period), "jq2_value"), *HOME_COLUMNS
    ).select(
        *alias_columns(
            id="id",
            day="transaction_date",
            amount="gross",
            in_group=F.lit(True),
            ticket="ticket",
        ),
        (F.col("channel_class") == DIGITAL).alias("online"),
        _feature_tokens("line", "company_id", "channel_class", "jq2_value"),
        *_clean_home_columns(),
    )
    payments = inputs.with_merchants(
        inputs.terminal_payments(period), "segment", *HOME_COLUMNS
    ).select(
        *alias_columns(
            id="id", day="transaction_date", amount="paid", in_group=F.lit(False)
        ),
        _feature_tokens("card", "segment", "payment_card_type"),
        *_clean_home_columns(),
    )
    return lines.unionByName(payments, allowMissingColumns=True)


def _loyalty_flags(transactions: DataFrame) -> DataFrame:
    """For each customer with ticket lines, flag whether most spend is in the group and whether most tickets are online."""
    in_group = F.col("in_group")
    is_ticket = F.isnotnull("ticket")
    ticket_aggs = alias_columns(
        inside=total("amount", in_group),
        outside=total("amount", ~in_group),
        online=F.bool_or("online"),
    )
    flags = alias_columns(
        group_lover=total("inside") > coalesce_zero(total("outside")),
        delivery_lover=2 * F.count_if(is_ticket & F.col("online"))
        > F.count_if(is_ticket),
    )
    return (
        transactions.groupBy("id", "ticket")
        .agg(*ticket_aggs)
        .groupBy("id")
        .agg(*flags)
        .dropna()
    )


def _most_visited_locations(transactions: DataFrame) -> DataFrame:
    """Return each id's top district and its region by weighted visit days, or only the region if it has no district."""
    weight = F.when(F.col("in_group"), STORE_DAY_WEIGHT).otherwise(1).alias("weight")
    visit_days = (
        transactions.dropna(how="all", subset=list(HOME_COLUMNS))
        .select("id", *HOME_COLUMNS, "day", weight)
        .distinct()
    )
    location_weights = visit_days.groupBy("id", *HOME_COLUMNS).agg(
        F.sum("weight").alias("weight")
    )
    location = F.struct(*HOME_COLUMNS)
    top_location = F.coalesce(
        top_label(location, "weight", F.isnotnull("district")),
        top_label(location, "weight"),
    )
    return (
        location_weights.groupBy("id")
        .agg(top_location.alias("usual"))
        .select("id", "usual.*")
    )


def _impute_home_location(people: DataFrame, declared: DataFrame) -> DataFrame:
    """Impute a missing region or district with the out-of-fold declared mode, conditioned on the other where possible."""
    imputed = people.select("*", fold_id())
    for target_col, group_cols in (
        ("region", ["district"]),
        ("region", []),
        ("district", ["region"]),
        ("district", []),
    ):
        imputed = skew_join(
            imputed,
            out_of_fold_mode(declared, target_col, group_cols),
            ["fold", *group_cols],
        )
        imputed = imputed.withColumn(
            target_col, F.coalesce(target_col, "commonest")
        ).drop("commonest")
    return imputed.drop("fold")


def trait_accuracy(predicted: DataFrame, declared: DataFrame) -> DataFrame:
    """Compute each trait's ``accuracy`` and majority-class baseline over the people who ``declared`` it."""
    predictions = predicted.unpivot("id", list(TRAITS), "trait", "guess")
    labels = declared.unpivot("id", list(TRAITS), "trait", "truth").dropna()
    by_class = predictions.join(labels, ["id", "trait"]).groupBy("trait", "truth")
    by_class = by_class.agg(
        *alias_columns(
            people=F.count("*"), right=F.count_if(F.col("guess") == F.col("truth"))
        )
    )
    declared_count = F.sum("people")
    metrics = alias_columns(
        declared=declared_count,
        accuracy=F.sum("right") / declared_count,
        baseline_accuracy=F.max("people") / declared_count,
    )
    return by_class.groupBy("trait").agg(*metrics)


def predicted_attribute_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Infer each buyer's home location, gender and age band from a year of purchases, and flag loyal and online customers.

    Home is the district with the most shopping days. Gender and age band are predicted out of fold, never from the
    buyer's own declaration. A ``group_lover`` spends more in the group than by card outside it, and a ``delivery_lover``
    has over half their tickets online. The month is overwritten in ``predicted_attributes``, where ``version`` is a hash
    of the row's attributes, and the accuracy of each trait is appended to ``predicted_attribute_accuracy``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    table = warehouse.customer_table("predicted_attributes")
    with StagingArea(spark) as staging:
        transactions = staging.keep(_spend_transactions(inputs, Period.trailing(month)))
        declared = staging.keep(get_declared_traits(inputs, month))
        tokens = staging.keep(
            transactions.select("id", F.explode("signs").alias("sign")).distinct()
        )
        sources = [
            _most_visited_locations(transactions),
            infer_classes(tokens, declared, CLASSES, staging),
        ]
        people = _impute_home_location(
            join_snapshots(_loyalty_flags(transactions), sources), declared
        )
        version = F.sha2(F.to_json(F.struct(*ATTRIBUTES)), 256)
        metadata_cols = alias_columns(
            flag_active=F.lit(True), version=version, process_date=F.lit(month)
        )
        overwrite_months(
            table,
            people.select("id", *ATTRIBUTES, *metadata_cols),
            [month],
            "ticket_lines",
        )

        stored = table.read([(month,)]).select("process_date", "id", *ATTRIBUTES)
        accuracy = trait_accuracy(stored, declared).withColumn(
            "process_date", F.lit(month)
        )
        warehouse.table("predicted_attribute_accuracy").append(
            with_audit_columns(accuracy, "person_snapshots")
        )
    return stored
