"""Report aggregations: shares, subtotals, overlapping levels and tender combinations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide, total

TOTAL = "TOTAL"
OTHERS_LABEL = "OTROS"


def share_of_total(measure: str, group_by: Sequence[str]) -> Column:
    """Return each row's fraction of its group total. Intended for small, already aggregated data.

    For groups that grow with the data, use ``joins.with_group_totals``.
    """
    return safe_divide(measure, F.sum(measure).over(Window.partitionBy(*group_by)))


def collapse_tail(
    df: DataFrame,
    group_by: Sequence[str],
    label_col: str,
    measure: str,
    min_pct: int = 1,
) -> DataFrame:
    """In an aggregated report, merge labels strictly below ``min_pct`` of their group total into ``OTHERS_LABEL``."""
    is_tail = (
        F.col(measure) * 100
        < F.sum(measure).over(Window.partitionBy(*group_by)) * min_pct
    )
    relabeled = df.withColumn(
        label_col, F.when(is_tail, OTHERS_LABEL).otherwise(F.col(label_col))
    )
    return relabeled.groupBy(*group_by, label_col).agg(F.sum(measure).alias(measure))


def subtotals(
    df: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Roll up the measures by ``dimensions``, including subtotals and a grand total.

    ``subtotal_level`` is the number of rolled-up dimensions. A rolled-up string dimension is labeled
    ``TOTAL``, while nulls in the source data stay null.
    """
    dtypes = dict(df.dtypes)
    level = F.bit_count(F.grouping_id()).alias("subtotal_level")
    rollup_df = df.rollup(*dimensions).agg(level, *alias_columns(**measures))
    labels = {
        name: F.when(
            F.col("subtotal_level") >= len(dimensions) - position, TOTAL
        ).otherwise(F.col(name))
        for position, name in enumerate(dimensions)
        if dtypes[name] == "string"
    }
    return rollup_df.withColumns(labels).select(
        "subtotal_level", *dimensions, *measures
    )


def aggregate_by_levels(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Column],
    level: str,
    member: str,
    **measures: Column
) -> DataFrame:
    """Aggregate the measures independently at several overlapping levels, so each level is exact.

    ``levels`` maps each level name to an expression for the row's member, or null to exclude the row from that level.
    """
    members_by_level = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    exploded = df.select("*", F.explode(members_by_level).alias(level, member)).dropna(
        subset=[member]
    )
    return exploded.groupBy(*keys, level, member).agg(*alias_columns(**measures))


def tender_combinations(
    payments: DataFrame, ticket_keys: Sequence[str], tender_col: str, amount_col: str
) -> DataFrame:
    """Return the ``payments`` count, sorted tender ``combination``, ``tender_classes`` and ``paid`` per ticket.

    Payments are pre-aggregated by tender, so ``collect_list`` only holds a ticket's few distinct tenders.
    """
    by_tender = payments.groupBy(*ticket_keys, tender_col).agg(
        *alias_columns(_times=F.count("*"), _paid=total(amount_col))
    )
    tender_counts = F.sort_array(F.collect_list(F.struct(tender_col, "_times")))
    repeated_tenders = F.transform(
        tender_counts, lambda x: F.array_repeat(x[tender_col], x["_times"].cast("int"))
    )
    return by_tender.groupBy(*ticket_keys).agg(
        F.sum("_times").alias("payments"),
        F.array_join(F.flatten(repeated_tenders), " + ").alias("combination"),
        F.count("*").alias("tender_classes"),
        total("_paid").alias("paid"),
    )
