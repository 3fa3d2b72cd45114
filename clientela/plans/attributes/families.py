"""The monthly attribute tables: one row per customer and month, with a column per slice, metric and window.

Every slice has every metric, and a total of 0 means the customer made no purchases in that slice and window. Category
slices are derived from the data, so a new division, trade or bank adds columns, which are null for months written
earlier. A row with no division, business unit, card type, card level, trade or bank falls into that dimension's
``no_definido`` slice, so the slices of each of these dimensions add up to the total.
"""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import (
    CARD_TENDER,
    DIGITAL,
    IN_STORE,
    OTHER_TENDER,
    PHARMACY_COMPANY_CODES,
    REPORT_MONTH,
    RETAIL_GROUPS,
    TENDER_TYPES,
)
from clientela.functions import ColumnOrName, as_column, alias_columns
from clientela.functions.dates import Period
from clientela.functions.labels import map_values, slugify
from clientela.functions.numbers import total
from clientela.operators.joins import join_snapshots, skew_join
from clientela.operators.merges import update_columns
from clientela.operators.rows import AUDIT_COLUMNS, union_all, with_audit_columns
from clientela.operators.windows import (
    METRIC_DEFAULTS,
    SpendColumns,
    TrailingWindows,
    rolling_features,
)
from clientela.plans.attributes.categories import labelled_products
from clientela.plans.attributes.shopping import LINE_SPEND
from clientela.plans.inputs import PRODUCT_KEY, UNKNOWN_ISSUER, Inputs, company_group
from clientela.session import map_concurrently, tuned
from clientela.sources.control import collect_distinct_values
from clientela.sources.warehouse import Table, Warehouse
from clientela.sources.workspace import StagingArea, materialize

# Default limit on slices per table. Exceeding it suggests that a label column is not categorical.
MAX_SLICES = 1000

RETAIL_CHANNELS = {DIGITAL: "digital", IN_STORE: "store"}
TERMINAL_CHANNELS = {"01": "card_in_person", "02": "card_remote"}
CARD_TYPES = {"CRÉDITO": "card_credit", "DÉBITO": "card_debit"}
UNLABELLED = "no_definido"

# The JVM won't JIT-compile methods over 8000 bytes, and by default Spark generates one for all metrics of five windows.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _slice_name(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with underscores. Returns null if any part is null."""
    return reduce(
        lambda acc, part: F.concat(acc, F.lit("_"), part), map(as_column, parts)
    )


def _category_slice_name(scope: ColumnOrName, kind: str, label: ColumnOrName) -> Column:
    return _slice_name(
        scope, F.lit(kind), F.coalesce(slugify(label), F.lit(UNLABELLED))
    )


def _collect_slice_names(max_slices: int, *dfs: DataFrame) -> list[str]:
    """Collect the distinct slice names from single-column DataFrames."""
    return collect_distinct_values(
        union_all(df.toDF("slice") for df in dfs), "slice", max_slices
    )


def retail_attributes(
    inputs: Inputs,
    customers: DataFrame,
    windows: TrailingWindows,
    max_slices: int = MAX_SLICES,
    with_categories: bool = True,
    packed_as: str | None = None,
) -> DataFrame:
    """Build retail spend features: overall, and by business, channel, business unit, division, price tier and tag."""
    scopes = (F.lit("retail"), F.col("company_group"))
    channel = map_values("channel_class", RETAIL_CHANNELS)
    member_of = F.array(*scopes, *(_slice_name(scope, channel) for scope in scopes))
    suffixes = ("", *(f"_{name}" for name in RETAIL_CHANNELS.values()))
    slices = [
        scope + suffix
        for scope, suffix in product(("retail", *RETAIL_GROUPS), suffixes)
    ]
    lines = inputs.retail_lines(windows.widest)
    if with_categories:
        products = materialize(_product_slices(inputs))
        unit_slice = _category_slice_name("company_group", "unit", "business_unit")
        units = materialize(
            lines.select("company_group", "business_unit")
            .distinct()
            .withColumn("unit", unit_slice)
        )
        default_slice = _slice_name(
            "company_group", F.lit("division"), F.lit(UNLABELLED)
        )
        slices += _collect_slice_names(
            max_slices,
            products.select(F.explode("slices")),
            units.select("unit"),
            units.select(default_slice),
        )
        lines = skew_join(
            skew_join(lines, products, PRODUCT_KEY),
            units,
            ["company_group", "business_unit"],
            nulls_match=True,
        )
        member_of = F.concat(
            member_of, F.array("unit"), F.coalesce("slices", F.array(default_slice))
        )
    return rolling_features(
        lines,
        customers,
        LINE_SPEND,
        windows,
        member_of,
        _all_metrics_by_slice(slices),
        packed_as,
    )


def _all_metrics_by_slice(slices: Sequence[str]) -> dict[str, Sequence[str]]:
    return dict.fromkeys(slices, tuple(METRIC_DEFAULTS))


def _product_slices(inputs: Inputs) -> DataFrame:
    def build_name(kind: str, label: ColumnOrName) -> Column:
        return _slice_name(company_group(), F.lit(kind), slugify(label))

    tag_slices = F.transform(
        F.coalesce("tags", F.array()), lambda tag: build_name("tag", tag)
    )
    slices = F.concat(
        F.array(
            _category_slice_name(company_group(), "division", "division"),
            build_name("tier", "price_tier"),
        ),
        tag_slices,
    )
    return labelled_products(inputs).select(
        *PRODUCT_KEY, F.array_compact(slices).alias("slices")
    )


def card_attributes(
    inputs: Inputs,
    customers: DataFrame,
    windows: TrailingWindows,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Build features for card spend at external merchants: overall, and by channel, card type, trade, bank and level.

    Each card level is also broken down by issuer: the group's own bank or other banks.
    """
    card_scope = F.lit("card")
    issuer = F.when(F.col("issuer") != UNKNOWN_ISSUER, F.lower("issuer"))
    category_slices = F.array(
        map_values("payment_card_type", CARD_TYPES, f"card_type_{UNLABELLED}"),
        _category_slice_name(card_scope, "level", "card_level"),
        _category_slice_name(_slice_name(card_scope, issuer), "level", "card_level"),
        _category_slice_name(card_scope, "trade", "segment"),
        _category_slice_name(card_scope, "bank", "bank"),
    )
    payments = inputs.with_merchants(
        inputs.terminal_payments(windows.widest), "segment"
    )
    spend = SpendColumns(
        day="transaction_date", ticket="transaction_ticket", amount="paid"
    )
    member_of = F.concat(
        F.array(card_scope, map_values("channel_id", TERMINAL_CHANNELS)),
        category_slices,
    ).alias("slices")
    payments = materialize(
        inputs.with_card(inputs.with_bank(payments)).select(
            "id", *astuple(spend), member_of
        )
    )
    slices = ["card", *TERMINAL_CHANNELS.values(), *CARD_TYPES.values()]
    slices += _collect_slice_names(max_slices, payments.select(F.explode("slices")))
    return rolling_features(
        payments,
        customers,
        spend,
        windows,
        F.col("slices"),
        _all_metrics_by_slice(slices),
    )


def wallet_attributes(
    inputs: Inputs,
    customers: DataFrame,
    windows: TrailingWindows,
    packed_as: str | None = None,
) -> DataFrame:
    """Build features for payments in the group's stores: by wallet, each other tender and the group's own cards."""
    own_card = F.when(
        (F.col("payment_tender_class") == CARD_TENDER) & F.col("own_bank"), "own_card"
    )
    overall_slices = [
        _slice_name(F.lit("paid"), method) for method in ("tender", own_card)
    ]
    member_of = F.array(
        *overall_slices,
        *(_slice_name("company_group", name) for name in overall_slices),
    )
    slices = [
        f"paid_{method}"
        for method in (*TENDER_TYPES.values(), OTHER_TENDER, "own_card")
    ]
    slices += [f"{group}_{name}" for group, name in product(RETAIL_GROUPS, slices)]
    payments = inputs.with_card(inputs.payments().dropna(subset=["id"]))
    spend = SpendColumns(day="payment_date", ticket="ticket", amount="paid")
    return rolling_features(
        payments,
        customers,
        spend,
        windows,
        member_of,
        _all_metrics_by_slice(slices),
        packed_as,
    )


def overwrite_month(table: Table, attributes: DataFrame, month: date) -> DataFrame:
    """Overwrite one month's partition of an attribute table, adding any new columns, and return the written rows."""
    df = attributes.withColumn("process_date", F.lit(month))
    table.ensure(df.schema).add_columns(df.schema)
    table.replace_partitions(df, scope=[(month,)])
    return table.read([(month,)])


def attribute_families_full_width(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Build the month's retail, card and wallet attribute tables, and return them joined on customer ID.

    Each table has a row for every customer with spend in any of the three sources in the trailing year. Exceeding
    ``max_slices`` in a table raises an error; slices are never dropped. The tables are bucketed by customer like
    the rest of the database, so they can be joined to each other and to other tables without a shuffle.
    """
    with tuned(spark, _CODEGEN_CONF), StagingArea(spark) as staging:
        inputs = Inputs(spark, data_dir).with_staged_lines(
            staging, Period.trailing(month).contains("transaction_date")
        )
        return _store_families(
            inputs, Warehouse.open(spark, database), month, max_slices
        )


def _store_families(
    inputs: Inputs, warehouse: Warehouse, month: date, max_slices: int
) -> DataFrame:
    windows = TrailingWindows(month)
    readers = (inputs.retail_lines, inputs.terminal_payments, inputs.payments)
    customers = materialize(
        union_all(reader(windows.widest).select("id") for reader in readers)
        .dropna()
        .distinct()
    )
    # Partition to match the table's buckets before unpacking features, to avoid shuffling the wide rows.
    customers = customers.repartition(warehouse.customer_buckets, "id")

    families = {
        "retail_attributes": (
            "ticket_lines",
            partial(retail_attributes, max_slices=max_slices),
        ),
        "card_attributes": (
            "terminal_snapshots",
            partial(card_attributes, max_slices=max_slices),
        ),
        "wallet_attributes": ("ticket_payments", wallet_attributes),
    }

    def write_family(name: str) -> DataFrame:
        source, build = families[name]
        attributes = with_audit_columns(build(inputs, customers, windows), source)
        return overwrite_month(warehouse.customer_table(name), attributes, month).drop(
            "process_date", *AUDIT_COLUMNS
        )

    family_dfs = map_concurrently(inputs.spark, write_family, families)
    return join_snapshots(
        family_dfs[0].select(F.lit(month).alias("process_date"), "id"), family_dfs
    )


def backfill_pharmacy_spend(table: Table, inputs: Inputs, month: date) -> None:
    """Add 1, 3 and 12-month pharmacy spend columns to a monthly table and backfill them for ``month`` only."""
    lines = inputs.lines(Period.trailing(month)).filter(
        F.col("company_id").isin(*PHARMACY_COMPANY_CODES)
    )
    aggregates = {
        f"pha_amount_{length}m": total(
            "net", Period.trailing(month, length).contains("transaction_date")
        )
        for length in (1, 3, 12)
    }
    updates = lines.groupBy("id").agg(
        *alias_columns(process_date=F.lit(month), **aggregates)
    )
    table.add_columns(updates.schema)
    update_columns(table, updates, ["process_date", "id"])


def attribute_column_backfill(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Add new attribute columns to the monthly spend table and backfill one month, leaving other data unchanged.

    If the table does not exist yet, it is first built from the ticket lines.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse.open(spark, database).table(
        "monthly_spend", ["process_date"], cluster_by=["id"]
    )
    if not table.exists():
        grouped_lines = inputs.lines().groupBy(
            F.col("month_start").alias("process_date"), "id"
        )
        table.replace(grouped_lines.agg(total("net").alias("amount_1m")))
    backfill_pharmacy_spend(table, inputs, month)
    df = table.read()
    return df.select("process_date", *df.drop("process_date").columns)
