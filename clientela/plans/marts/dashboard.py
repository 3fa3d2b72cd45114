"""Dashboard queries over the stored customer mart.

If ``database`` is given, a panel reads the mart that ``customer_360_mart`` wrote there. Otherwise, it first
publishes a temporary mart with the columns it needs. ``selections`` maps mart columns to filter values.
"""

from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from clientela.business import CAPITAL_REGIONS, REPORT_MONTH
from clientela.operators.rows import ALL_VALUES, Selections, apply_facet_filters
from clientela.plans.inputs import Inputs
from clientela.plans.marts import panels
from clientela.plans.marts.customer import MART, publish_mart
from clientela.sources.warehouse import Warehouse

# Default filters for the KPI cards page.
DEFAULT_SELECTIONS = MappingProxyType(
    {"region": CAPITAL_REGIONS, "gender": (ALL_VALUES, "F"), "birth_cohort": ()}
)


def _build_and_publish_mart(
    spark: SparkSession,
    data_dir: str,
    database: str | None,
    month: date,
    with_history: bool = False,
    with_categories: bool = False,
) -> DataFrame:
    warehouse = Warehouse.open(spark, database)
    if database:
        return warehouse.table(MART).read()
    return publish_mart(
        Inputs(spark, data_dir), warehouse, month, with_history, with_categories
    )


def dashboard_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    selections: Selections | None = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return the KPI cards: active customers by channel and gender, with shares and month-over-month change."""
    return panels.kpi_cards(
        apply_facet_filters(
            _build_and_publish_mart(spark, data_dir, database, month), selections
        )
    )


def dashboard_distributions(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    selections: Selections | None = None,
) -> DataFrame:
    """Return the distribution of active customers by value tier, age band and birth cohort."""
    return panels.customer_distributions(
        apply_facet_filters(
            _build_and_publish_mart(spark, data_dir, database, month), selections
        )
    )


def dashboard_folded_shares(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    selections: Selections | None = None,
) -> DataFrame:
    """Return active customers by region and by interest segment, collapsing labels under 1% into one category."""
    return panels.collapsed_shares(
        apply_facet_filters(
            _build_and_publish_mart(spark, data_dir, database, month), selections
        )
    )


def dashboard_activity_trend(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    selections: Selections | None = None,
) -> DataFrame:
    """Return the 13-month trend of active customers, in total and by channel type.

    The window ends at the mart's ``process_date``, falling back to ``month`` only if the mart is empty.
    """
    mart = _build_and_publish_mart(spark, data_dir, database, month, with_history=True)
    first_row = mart.select("process_date").first()
    return panels.activity_trend(
        apply_facet_filters(mart, selections),
        first_row.process_date if first_row else month,
    )


def dashboard_spend_per_buyer(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    selections: Selections | None = None,
) -> DataFrame:
    """Return the spend per active buyer at each of the three product category levels."""
    mart = _build_and_publish_mart(
        spark, data_dir, database, month, with_categories=True
    )
    return panels.spend_per_buyer(apply_facet_filters(mart, selections))
