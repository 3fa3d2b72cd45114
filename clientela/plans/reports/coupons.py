"""Coupon reports: campaign performance, declining redemptions and coupon classification."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period, shift_month
from clientela.functions.labels import normalize_text
from clientela.functions.numbers import coalesce_zero, percent, safe_divide, total
from clientela.functions.parsing import read_number
from clientela.operators.ranking import top_k
from clientela.operators.text_match import match_labels
from clientela.plans.inputs import Inputs
from clientela.sources.workspace import materialize


def _get_coupon_lines(inputs: Inputs, period: Period | None = None) -> DataFrame:
    """Return ticket lines with a coupon. ``use`` is 1 for a redemption and -1 for a return that reverses one."""
    lines = inputs.lines(period).dropna(subset=["campaign_id"])
    return lines.withColumn("use", F.when(F.col("net") < 0, -1).otherwise(1))


def _get_issued_coupon_counts(inputs: Inputs) -> DataFrame:
    """Return the number of coupons issued per ``campaign_id`` and ``month_code``, taking the max for duplicate keys."""
    valid_counts = inputs.code_list("coupon_issues").filter(
        F.col("label").rlike(r"\A[0-9]{1,9}\z")
    )
    grouped_counts = valid_counts.groupBy(
        *alias_columns(campaign_id="code", month_code="subcode")
    )
    return grouped_counts.agg(F.max(F.col("label").try_cast("bigint")).alias("issues"))


def _to_month_code(month: Column) -> Column:
    return F.date_format(month, "yyyyMM")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, margin and redemption rate per campaign, and flag loss-making campaigns."""
    inputs = Inputs(spark, data_dir)
    campaign_metrics = (
        _get_coupon_lines(inputs)
        .groupBy("month_start", "campaign_id")
        .agg(
            total("net").alias("amount"),
            coalesce_zero(total(read_number("product_item_profit"))).alias("margin"),
            F.sum("use").alias("uses"),
            F.count_distinct("id").alias("customers"),
        )
    )
    metrics_with_month_code = campaign_metrics.withColumn(
        "month_code", _to_month_code(F.col("month_start"))
    )
    return metrics_with_month_code.join(
        _get_issued_coupon_counts(inputs), ["campaign_id", "month_code"], "left"
    ).select(
        *campaign_metrics.columns,
        safe_divide("amount", "customers").alias("amount_per_customer"),
        "issues",
        percent("uses", "issues").alias("redemption_pct"),
        (F.col("margin") < 0).alias("loss_making"),
    )


def coupon_top_movers(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH, top: int = 30
) -> DataFrame:
    """List the campaigns with the largest month-on-month drop in redemptions despite issuing more coupons."""
    inputs = Inputs(spark, data_dir)

    def aggregate_with_delta(
        df: DataFrame, value_column: str, metric_name: str
    ) -> DataFrame:
        current_total, previous_total = (
            F.sum(
                F.when(
                    F.col("month_code") == _to_month_code(F.lit(target_month)),
                    F.col(value_column),
                ).otherwise(0)
            )
            for target_month in (month, shift_month(month, -1))
        )
        return df.groupBy("campaign_id").agg(
            current_total.alias(metric_name),
            (current_total - previous_total).alias(f"delta_{metric_name}"),
        )

    lines = _get_coupon_lines(inputs, Period.trailing(month, 2)).withColumn(
        "month_code", _to_month_code(F.col("month_start"))
    )
    redemptions = aggregate_with_delta(lines, "use", "uses")
    issued_counts = aggregate_with_delta(
        _get_issued_coupon_counts(inputs), "issues", "issues"
    )
    declining_campaigns = redemptions.join(issued_counts, "campaign_id").filter(
        (F.col("delta_issues") > 0) & (F.col("delta_uses") < 0)
    )
    top_movers = top_k(
        declining_campaigns, ["delta_uses", "campaign_id"], top, "mover_rank"
    )
    return top_movers.select(
        "mover_rank", "campaign_id", "uses", "issues", "delta_uses", "delta_issues"
    )


def coupon_label_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Match free-text coupon descriptions to catalog labels, using an exact match with a fuzzy match as fallback."""
    inputs = Inputs(spark, data_dir)
    # Aggregate first so that normalization runs once per distinct description rather than once per line.
    description_counts = (
        inputs.lines().dropna(subset=["campaign_desc"]).groupBy("campaign_desc").count()
    )
    normalized_counts = description_counts.groupBy(
        normalize_text("campaign_desc").alias("key_norm")
    ).agg(F.sum("count").alias("line_count"))
    catalog = inputs.code_list("coupon_label").withColumn(
        "code", normalize_text("code")
    )
    return match_labels(
        materialize(normalized_counts).filter(F.col("key_norm") != ""),
        catalog,
        "key_norm",
        max_edits,
    )
