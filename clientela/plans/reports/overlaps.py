"""Estimates of customer overlap, retention, churn and acquisition across companies, with demographic breakdowns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import FIRST_MONTH, REPORT_MONTH, UNDEFINED
from clientela.functions import alias_columns
from clientela.functions.dates import Period, shift_month
from clientela.functions.labels import bucketize
from clientela.operators.overlaps import (
    count_by_label,
    build_member_sketches,
    members_by_combination,
    merge_member_sketches,
    estimate_overlap,
)
from clientela.plans.audiences.segments import COMBINATION_ORDER
from clientela.plans.inputs import Inputs, company_group
from clientela.plans.marts.customer import AGE_BANDS
from clientela.plans.summaries import (
    WINDOW_KEYS,
    WINDOW_LENGTHS,
    load_monthly_summaries,
    window_months,
)
from clientela.sources.control import literal_table
from clientela.sources.warehouse import Warehouse

SAME, PRIOR = "SAME", "PRIOR"

# Default label for each breakdown dimension, assigned to customers with no label in that dimension.
BREAKDOWN_DEFAULT_LABELS = {
    "total": "TOTAL",
    "region": UNDEFINED,
    "gender": UNDEFINED,
    "age_band": UNDEFINED,
}


def load_customer_cube(
    inputs: Inputs, warehouse: Warehouse, since: date | None
) -> DataFrame:
    """Load the ``members`` sketch for each ``source_month`` and company.

    The cube is built if missing. If ``since`` is set, it is refreshed from that month onward.
    """
    table = warehouse.table("company_customer_cube", partition_by=["month_start"])
    group_keys = ["month_start", "company_id"]
    return load_monthly_summaries(
        table,
        inputs,
        lambda lines: build_member_sketches(lines, group_keys, "id"),
        since,
    )


def load_profile_cube(
    inputs: Inputs, warehouse: Warehouse, month: date, refresh: bool
) -> DataFrame:
    """Load the ``members`` sketch for each demographic ``dimension`` and known ``label`` as of ``month``."""
    table = warehouse.table("customer_profile_cube", partition_by=["process_date"])
    if refresh or not table.holds((month,)):
        dimension_columns = alias_columns(
            region=F.upper("region"),
            gender=F.upper("gender"),
            age_band=bucketize("age", AGE_BANDS),
        )
        demographics = inputs.people(month, "region", "gender", "age").select(
            "id", *dimension_columns
        )
        known_labels = demographics.unpivot("id", None, "dimension", "label").filter(
            F.col("label") != UNDEFINED
        )
        sketches = build_member_sketches(known_labels, ["dimension", "label"], "id")
        table.replace_partitions(
            sketches.withColumn("process_date", F.lit(month)), [(month,)]
        )
    return table.read([(month,)]).drop("process_date")


def compute_company_overlaps(
    cube: DataFrame, report_period: Period, lengths: Sequence[int]
) -> DataFrame:
    """Estimate pairwise company overlaps for the windows ending in each month of ``report_period``.

    ``cube`` holds a ``members`` sketch per ``source_month`` and company, so the cost scales with the number of
    companies and months rather than the number of customers.
    """
    extended_period = Period(
        shift_month(report_period.start, -max(lengths)), report_period.end
    )
    company_ids = cube.agg(F.collect_set("company_id")).scalar()
    company_months = window_months(
        cube.sparkSession, extended_period, lengths
    ).withColumn("companies", company_ids)
    company_months = company_months.withColumn(
        "company_id", F.explode("companies")
    ).join(cube, ["source_month", "company_id"], "left")
    window_sketches = merge_member_sketches(
        company_months, [*WINDOW_KEYS, "company_id"]
    )

    next_window_end = F.add_months("month_start", "window_months")
    comparisons = F.explode(
        F.create_map(F.lit(SAME), "month_start", F.lit(PRIOR), next_window_end)
    )
    sketches_a = window_sketches.select(
        *WINDOW_KEYS, *alias_columns(company_a="company_id", a="members")
    )
    sketches_b = window_sketches.select(
        comparisons.alias("comparison", "month_start"),
        "window_months",
        *alias_columns(company_b="company_id", b="members")
    )
    # Comparing sketches is expensive despite the low row count, so repartition by window to use all cores.
    num_partitions = cube.sparkSession.sparkContext.defaultParallelism
    pairs = (
        sketches_a.filter(report_period.contains("month_start"))
        .repartition(num_partitions, *WINDOW_KEYS)
        .join(sketches_b.hint("merge"), WINDOW_KEYS)
    )
    pairs = pairs.filter(
        (F.col("comparison") == PRIOR) | (F.col("company_a") < F.col("company_b"))
    )
    return pairs.select(
        *WINDOW_KEYS,
        "comparison",
        "company_a",
        "company_b",
        *estimate_overlap("a", "b")
    )


def customer_overlap_estimates(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
    first_month: date = FIRST_MONTH,
    month: date = REPORT_MONTH,
    lengths: Sequence[int] = WINDOW_LENGTHS,
) -> DataFrame:
    """Estimate shared, retained, churned and acquired customers by month and window length from a stored cube.

    Each company's customers in a window are compared with another company's in the ``SAME`` window, or with any
    company's in the ``PRIOR`` window of the same length. When a company is compared with itself, ``both_est`` counts
    retained customers, ``only_a_est`` acquired and ``only_b_est`` churned. The first run builds the cube. Later runs
    read ticket lines only to refresh months from ``since`` onward.
    """
    cube = load_customer_cube(
        Inputs(spark, data_dir), Warehouse.open(spark, database), since
    )
    return compute_company_overlaps(cube, Period(first_month, month), lengths)


def cross_shopping_estimates(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
    first_month: date = FIRST_MONTH,
    month: date = REPORT_MONTH,
    lengths: Sequence[int] = WINDOW_LENGTHS,
) -> DataFrame:
    """Estimate customers per combination of company groups, by region, gender and age band, from stored cubes.

    Each customer is counted once per window and ``dimension``, under the full combination of groups they used in that
    window and their label as of ``month``. Counts are exact as long as no group or label exceeds 16,384 people. Above
    that, the standard error is at most 0.8% of the window population or the demographics population, whichever is
    larger. The cubes are built and refreshed as in ``customer_overlap_estimates``, which shares the customer cube.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    cube = load_customer_cube(inputs, warehouse, since).withColumn(
        "company_group", company_group()
    )
    windowed_cube = cube.join(
        window_months(spark, Period(first_month, month), lengths), "source_month"
    )
    counts = count_by_label(
        members_by_combination(
            windowed_cube, WINDOW_KEYS, "company_group", COMBINATION_ORDER
        ),
        load_profile_cube(inputs, warehouse, month, refresh=since is not None),
        literal_table(
            spark, BREAKDOWN_DEFAULT_LABELS.items(), "dimension string, label string"
        ),
    )
    metrics = alias_columns(group_count="member_count", customers_est="members_est")
    return counts.select(*WINDOW_KEYS, "dimension", "label", "combination", *metrics)
