"""Monthly sales cube with sketches for estimating distinct customers and tickets over any period or grain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions.dates import (
    in_or_after_month,
    last_closed_month,
    calendar_months_between,
)
from clientela.functions.numbers import safe_divide
from clientela.operators.joins import with_group_totals
from clientela.operators.sketches import (
    CUBE_SETTINGS,
    roll_up,
    build_sketch_cube,
    with_estimates,
)
from clientela.plans.inputs import Inputs
from clientela.session import tuned
from clientela.sources.warehouse import Table, Warehouse

UNIT_COLUMNS = ("company_id", "business_unit", "channel_class")
CATEGORY_COLUMNS = ("jq1_value", "jq2_value")
SUM_MEASURES = {"gross_amount": "gross", "net_amount": "net"}
DISTINCT_COUNT_MEASURES = {"customers": "id", "tickets": "ticket"}

CATEGORY_CUBE = "category_sales_cube"
UNIT_CUBE = "unit_sales_cube"
DIMENSIONS = {CATEGORY_CUBE: UNIT_COLUMNS + CATEGORY_COLUMNS, UNIT_CUBE: UNIT_COLUMNS}


def _get_cube_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.table(
        table_name, partition_by=["month_start"], cluster_by=DIMENSIONS[table_name]
    )


def refresh_cube(
    cube_table: Table, lines: DataFrame, since: date | None = None
) -> None:
    """Overwrite the cube's monthly partitions from the month of ``since`` onward, or all of them if it is None.

    Partitions in that range that no longer have source lines are cleared.
    """
    last_date = F.max("transaction_date").alias("last_date")
    lines_to_refresh = lines.filter(in_or_after_month(since, "transaction_date"))
    with tuned(cube_table.spark, CUBE_SETTINGS):
        cube_table.replace_months(
            build_sketch_cube(
                lines_to_refresh,
                ["month_start", *cube_table.cluster_by],
                SUM_MEASURES,
                DISTINCT_COUNT_MEASURES,
                last_date,
            ),
            since,
        )


def compute_period_metrics(cube: DataFrame) -> DataFrame:
    """Roll up the cube to per-company and overall metrics for the periods ending with the last closed month."""
    months_ago = calendar_months_between("anchor", "month_start")
    period_lengths = {"1M": 1, "3M": 3, "12M": 12, "YTD": F.month("anchor")}
    period_labels = F.array(
        *(
            F.when((months_ago >= 0) & (months_ago < length), label)
            for label, length in period_lengths.items()
        )
    )
    period_rows = with_group_totals(
        cube, [], anchor=last_closed_month(F.max("last_date"))
    )
    period_rows = period_rows.withColumn(
        "period", F.explode(F.array_compact(period_labels))
    ).withColumnRenamed("net_amount", "amount")
    rolled_up = roll_up(
        period_rows,
        [["period", "company_id"], ["period"]],
        ["amount"],
        list(DISTINCT_COUNT_MEASURES),
    )
    return with_estimates(rolled_up, list(DISTINCT_COUNT_MEASURES)).withColumn(
        "avg_ticket", safe_divide("amount", "tickets_est")
    )


def sales_sketch_cube(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Build the monthly cube by business unit and category, with mergeable sketches of customers and tickets.

    If ``since`` is set, only lines from that month onward are read, and earlier partitions are left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    cube_table = _get_cube_table(Warehouse.open(spark, database), CATEGORY_CUBE)
    refresh_cube(
        cube_table, inputs.with_products(inputs.lines(), *CATEGORY_COLUMNS), since
    )
    estimate_columns = (f"{measure}_est" for measure in DISTINCT_COUNT_MEASURES)
    return with_estimates(cube_table.read(), list(DISTINCT_COUNT_MEASURES)).select(
        "month_start",
        *UNIT_COLUMNS,
        *CATEGORY_COLUMNS,
        *SUM_MEASURES,
        *estimate_columns,
    )


def sketch_period_counts(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate distinct customers, distinct tickets and average ticket for 1M, 3M, 12M and YTD from a stored cube.

    Uses the category cube written by ``sales_sketch_cube`` if it exists, and otherwise a smaller unit-level cube that
    is built on the first run. Once a cube exists, ticket lines are read only to refresh months from ``since`` onward.
    """
    warehouse = Warehouse.open(spark, database)
    cube_table = _get_cube_table(warehouse, CATEGORY_CUBE)
    if not cube_table.exists():
        cube_table = _get_cube_table(warehouse, UNIT_CUBE)
        if since or not cube_table.exists():
            refresh_cube(
                cube_table,
                Inputs(spark, data_dir).lines(),
                since if cube_table.exists() else None,
            )
    elif since:
        sales_sketch_cube(spark, data_dir, warehouse.database, since)
    return compute_period_metrics(cube_table.read())
