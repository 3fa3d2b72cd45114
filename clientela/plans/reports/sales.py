"""Retail sales by time, place, brand and product. Returns count as negative sales unless a job says otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.business import CAPITAL_REGIONS, DIGITAL, REPORT_MONTH, UNDEFINED
from clientela.functions import ColumnOrName, alias_columns
from clientela.functions.dates import Period, shift_month, week_start
from clientela.functions.labels import clean_label
from clientela.functions.numbers import coalesce_zero, percent, safe_divide, total
from clientela.functions.parsing import read_number
from clientela.operators.joins import skew_join
from clientela.operators.periods import series_summary, with_series_context
from clientela.operators.ranking import top_k_per_group
from clientela.operators.summaries import TOTAL, aggregate_by_levels, subtotals
from clientela.plans.inputs import PLACE_KEY, PRODUCT_KEY, Inputs
from clientela.sources.task_sizes import materialize_in_small_tasks, small_tasks
from clientela.sources.workspace import materialize

PROVINCES = "PROVINCIAS"


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each business's monthly sales, tickets, active customers, average ticket and digital share.

    ``avg_ticket`` is sales divided by tickets. ``avg_customer_ticket`` is the unweighted mean of the
    per-customer averages, so a one-time buyer has the same weight as a daily one.
    """
    keys = ["month_start", "company_group"]
    is_digital = F.col("channel_class") == DIGITAL
    customer_totals = (
        Inputs(spark, data_dir)
        .retail_lines()
        .groupBy(*keys, "id")
        .agg(
            coalesce_zero(total("gross", ~is_digital)).alias("in_store"),
            coalesce_zero(total("gross", is_digital)).alias("online"),
            F.count_distinct("ticket").alias("own_tickets"),
        )
    )
    customer_amount = F.col("in_store") + F.col("online")
    metrics = alias_columns(
        amount=total(customer_amount),
        store_amount=total("in_store"),
        digital_amount=total("online"),
        digital_pct=percent(total("online"), total(customer_amount)),
        tickets=F.sum("own_tickets"),
        active_customers=F.count_if(F.col("own_tickets") > 0),
        avg_ticket=safe_divide(total(customer_amount), F.sum("own_tickets")),
        avg_customer_ticket=F.avg(safe_divide(customer_amount, "own_tickets")),
    )
    return customer_totals.groupBy(keys).agg(*metrics)


def summarize_sales(lines: DataFrame, *grain: ColumnOrName) -> DataFrame:
    """Aggregate sale lines by company and ``grain`` into tickets, customers, net amount, discount and average ticket."""
    summary = (
        lines.filter("is_sale")
        .groupBy("company_id", *grain)
        .agg(
            F.count_distinct("transaction_id").alias("tickets"),
            F.count_distinct("id").alias("customers"),
            total("net").alias("amount"),
            coalesce_zero(total(read_number("product_item_dsct_amount"))).alias(
                "discount"
            ),
        )
    )
    return summary.withColumn("avg_ticket", safe_divide("amount", "tickets"))


def hourly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, excluding returns, by company, month and hour of day. Unparseable timestamps get a null hour."""
    return summarize_sales(
        Inputs(spark, data_dir).lines(),
        "month_start",
        F.hour("sold_at").alias("hour_of_day"),
    )


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, excluding returns, by company, day and channel."""
    return summarize_sales(
        Inputs(spark, data_dir).lines(), "transaction_date", "channel_class"
    )


def _aggregate_tickets_by_region(
    inputs: Inputs, lines: DataFrame, period_col: str, amount_col: str
) -> DataFrame:
    """Pre-aggregate lines to tickets and add the region, since reports expand each row per level and distinct count."""
    tickets = lines.groupBy(period_col, *PLACE_KEY, "id", "ticket").agg(
        total(amount_col).alias("amount")
    )
    return inputs.with_places(tickets, "region")


def weekly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by company, store region and week, with subtotals whose distinct counts are exact."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.lines().withColumn("week_start", week_start("transaction_date"))
    report = subtotals(
        _aggregate_tickets_by_region(inputs, lines, "week_start", "gross"),
        ["company_id", "region", "week_start"],
        amount=total("amount"),
        tickets=F.count_distinct("ticket"),
        customers=F.count_distinct("id"),
    )
    return materialize_in_small_tasks(
        report.withColumn("spend_per_customer", safe_divide("amount", "customers")),
        lines,
    )


def geo_level_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by region, for all provinces and nationally. Levels overlap, so filter on ``geo_level``."""
    inputs = Inputs(spark, data_dir)
    region = F.col("region")
    levels = {
        "REGION": region,
        "GROUP": F.when(~region.isin(*CAPITAL_REGIONS), PROVINCES),
        "NATIONAL": F.lit(TOTAL),
    }
    lines = inputs.lines()
    report = aggregate_by_levels(
        _aggregate_tickets_by_region(inputs, lines, "month_start", "net"),
        ["month_start", "company_id"],
        levels,
        level="geo_level",
        member="area",
        amount=total("amount"),
        tickets=F.count_distinct("ticket"),
        customers=F.count_distinct("id"),
        places=F.count_distinct("place_id"),
    )
    return materialize_in_small_tasks(report, lines)


def store_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's monthly sales with a running total, a moving average and the previous and next values."""
    lines = Inputs(spark, data_dir).lines().dropna(subset=["place_id"])
    monthly_sales = lines.groupBy(*PLACE_KEY, "month_start").agg(
        total("net").alias("amount")
    )
    return with_series_context(monthly_sales, PLACE_KEY, "month_start", "amount")


def product_series_summary(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Summarize each product's trailing twelve months: total, year-over-year change, best, worst and trend."""
    current_year = Period.trailing(month)
    prior_year = Period.trailing(shift_month(month, -12))
    lines = (
        Inputs(spark, data_dir)
        .lines(Period(prior_year.start, current_year.end))
        .dropna(subset=["product_item_id"])
    )
    monthly_sales = lines.groupBy(*PRODUCT_KEY, "month_start").agg(
        total("net").alias("amount")
    )
    return series_summary(
        monthly_sales, PRODUCT_KEY, "month_start", "amount", current_year, prior_year
    )


def brand_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top brands of each company and month by sales, with their sales share and rank by customer count."""
    inputs = Inputs(spark, data_dir)
    market_keys = ["month_start", "company_id"]
    products = inputs.products("brand_name").select(
        *PRODUCT_KEY, clean_label("brand_name").alias("brand")
    )
    lines = inputs.lines()
    branded_lines = skew_join(lines, products, PRODUCT_KEY).fillna(UNDEFINED, "brand")
    brands = branded_lines.groupBy(*market_keys, "brand").agg(
        *alias_columns(amount=total("net"), customers=F.count_distinct("id"))
    )
    with small_tasks(lines):
        brands = materialize(brands)

    # A market with n lines has fewer than sqrt(2n) distinct customer counts, so these window partitions stay small.
    market_window = Window.partitionBy(market_keys)
    reach_ranks = brands.groupBy(*market_keys, "customers").agg(
        F.dense_rank()
        .over(market_window.orderBy(F.desc("customers")))
        .alias("reach_rank"),
        F.sum(total("amount")).over(market_window).alias("market_amount"),
    )
    top_brands = top_k_per_group(
        brands, market_keys, [F.desc("amount")], top, "sales_rank", with_ties=True
    )
    ranked = skew_join(top_brands, reach_ranks, [*market_keys, "customers"])
    return ranked.withColumn("share_pct", percent("amount", "market_amount")).drop(
        "market_amount"
    )
