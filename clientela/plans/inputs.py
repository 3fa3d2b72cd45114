"""Typed views of the raw tables, with codes standardized across companies and master data lookups."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela import business
from clientela.functions.dates import (
    Period,
    month_start,
    require_month_start,
    shift_month,
)
from clientela.functions.labels import map_values
from clientela.functions.numbers import coalesce_zero
from clientela.functions.parsing import (
    parse_amount,
    parse_day_first_timestamp,
    read_number,
)
from clientela.operators.joins import canonicalize, skew_join
from clientela.operators.rows import latest_snapshot, filter_same_day_events
from clientela.sources.tables import read_table
from clientela.sources.workspace import StagingArea

PRODUCT_KEY = ("company_id", "product_item_id")
PLACE_KEY = ("company_id", "place_id")
TICKET_KEY = ("company_id", "transaction_id")

# Product hierarchy: division, department and line.
CATEGORY_LEVELS = ("jq1_value", "jq2_value", "jq3_value")

_SPEND_COLUMNS = (
    "id",
    *PRODUCT_KEY,
    "ticket",
    "transaction_date",
    "channel",
    "channel_class",
    "company_group",
    "business_unit",
)

# Contract types.
CREDIT, INSURANCE = "credit", "insurance"

# Card issuer: the group's bank, another bank, or unknown if the card prefix (BIN) is not in the lookup table.
OWN_ISSUER = "OWN"
OTHER_ISSUER = "OTHER"
UNKNOWN_ISSUER = "UNKNOWN"


def latest_contract_month(month: date) -> date:
    """Return the latest month reported by lenders and insurers as of the close of ``month``."""
    return shift_month(month, -business.CONTRACT_LAG_MONTHS)


def company_group() -> Column:
    """The retail business of ``company_id``, null for any other company."""
    return map_values("company_id", business.COMPANY_GROUPS)


def _ticket_key() -> Column:
    """Build a composite key, since ticket numbers are not unique across companies. Null if either part is null."""
    return F.when(
        F.isnotnull("company_id") & F.isnotnull("transaction_id"), F.struct(*TICKET_KEY)
    )


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables in a data folder. Derived columns are computed only if a job uses them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without transformations."""
        return read_table(self.spark, self.folder, name)

    def _dated(self, name: str, date_column: str, period: Period | None) -> DataFrame:
        df = self.table(name).withColumn("month_start", month_start(date_column))
        return df if period is None else df.filter(period.contains(date_column))

    def lines(self, period: Period | None = None) -> DataFrame:
        """Return the ticket lines in the period, including duplicates and returns.

        ``gross`` and ``net`` are the line amounts, 0 if unparseable. ``is_sale`` is false for returns and
        null for lines without a transaction type.
        """
        is_digital = F.col("channel").isin(*business.DIGITAL_CHANNELS)
        return self._dated("ticket_lines", "transaction_date", period).withColumns(
            {
                "gross": coalesce_zero(read_number("product_item_gross_amount")),
                "net": coalesce_zero(read_number("product_item_amount")),
                "ticket": _ticket_key(),
                "sold_at": parse_day_first_timestamp("transaction_datetime"),
                "is_sale": ~F.col("transaction_type").isin(*business.RETURN_TYPES),
                "channel_class": F.when(is_digital, business.DIGITAL).otherwise(
                    business.IN_STORE
                ),
                "company_group": company_group(),
            }
        )

    def with_staged_lines(self, staging: StagingArea, predicate: Column) -> "Inputs":
        """Return inputs with the lines matching ``predicate`` staged, for jobs that scan the lines repeatedly.

        The source is read and its amounts are parsed only once. Only the spend columns are kept.
        """
        spend = self.lines().filter(predicate).select(*_SPEND_COLUMNS, "gross")
        return _StagedInputs(self.spark, self.folder, staging.keep(spend))

    def retail_lines(self, period: Period | None = None) -> DataFrame:
        """Return the lines of the four retail businesses, excluding all other company codes."""
        return self.lines(period).filter(
            F.col("company_id").isin(*business.RETAIL_COMPANY_CODES)
        )

    def purchases(self) -> DataFrame:
        """Return the lines booked as regular sales, which are used for model training."""
        return self.lines().filter(F.col("transaction_type").isin(*business.SALE_TYPES))

    def payments(self, period: Period | None = None) -> DataFrame:
        """Return payments for the group's tickets, including refunds. ``paid`` is 0 if unparseable."""
        return self._dated("ticket_payments", "payment_date", period).withColumns(
            {
                "paid": coalesce_zero(parse_amount("payment_amount")),
                "ticket": _ticket_key(),
                "tender": map_values(
                    "payment_tender_class", business.TENDER_TYPES, business.OTHER_TENDER
                ),
                "company_group": company_group(),
            }
        )

    def terminal_payments(self, period: Period | None = None) -> DataFrame:
        """Return card payments at external merchants, excluding duplicates from later snapshots."""
        snapshots = self._dated("terminal_snapshots", "snapshot_date", period)
        payments = filter_same_day_events(
            snapshots, "transaction_date", "snapshot_date"
        )
        return payments.withColumn(
            "paid", coalesce_zero(parse_amount("product_item_gross_amount"))
        )

    def browsing(self, period: Period | None = None) -> DataFrame:
        """Return web and app events of identified visitors. ``day`` is the event date, even for late arrivals."""
        events = self.table("browsing_events").dropna(
            subset=["id", "company_id", "event_time"]
        )
        events = events.withColumn("day", F.to_date("event_time")).withColumn(
            "month_start", month_start("day")
        )
        return events if period is None else events.filter(period.contains("day"))

    def people(self, month: date, *columns: str, valid_only: bool = False) -> DataFrame:
        """Return one row per ``id`` from the month's demographic snapshot, with the requested columns."""
        snapshot = self.table("person_snapshots").filter(
            F.col("process_date") == require_month_start(month)
        )
        return (
            (snapshot.filter("is_valid") if valid_only else snapshot)
            .select("id", *columns)
            .distinct()
        )

    def contacts(self, month: date) -> DataFrame:
        """Return the month's contact records with a non-null ``id``."""
        snapshot = self.table("contact_points").filter(
            F.col("process_date") == require_month_start(month)
        )
        return snapshot.dropna(subset=["id"])

    def contracts(self, *months: date, kind: str | None = None) -> DataFrame:
        """Return deduplicated loan and policy reports with a non-null ``id``. ``balance`` is 0 if unparseable."""
        reports = self.table("contract_reports").filter(F.isnotnull("id"))
        if months:
            reports = reports.filter(F.col("report_date").isin(*months))
        if kind:
            reports = reports.filter(F.col("contract_kind") == kind)
        return reports.distinct().withColumn(
            "balance", coalesce_zero(parse_amount("amount"))
        )

    def code_list(self, name: str) -> DataFrame:
        """Return a manually maintained lookup table. Codes may be duplicated or have multiple labels."""
        return (
            self.table("code_lists")
            .filter(F.col("list_name") == name)
            .drop("list_name")
        )

    def products(self, *columns: str) -> DataFrame:
        """Return one row per product from the latest snapshot."""
        return (
            latest_snapshot(self.table("product_snapshots"))
            .select(*PRODUCT_KEY, *columns)
            .distinct()
        )

    def places(self, *columns: str) -> DataFrame:
        """Return one row per store or merchant from the latest snapshot."""
        return (
            latest_snapshot(self.table("place_snapshots"))
            .select(*PLACE_KEY, *columns)
            .distinct()
        )

    def merchants(self, *columns: str) -> DataFrame:
        """Return one row per ``commerce_id`` from the latest place snapshot."""
        merchants = self.places(*columns).filter(
            F.col("company_id") == business.CARD_TERMINAL_COMPANY_CODE
        )
        return merchants.select(F.col("place_id").alias("commerce_id"), *columns)

    def with_products(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given product columns, which are null for unmatched products."""
        return skew_join(df, self.products(*columns), PRODUCT_KEY)

    def with_places(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given store columns, which are null for unmatched stores."""
        return skew_join(df, self.places(*columns), PLACE_KEY)

    def with_merchants(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given merchant columns to terminal payments. They are null for unmatched merchants."""
        return skew_join(df, self.merchants(*columns), ["commerce_id"])

    def with_bank(self, df: DataFrame) -> DataFrame:
        """Add ``bank``, the canonical name for the spelling variants in ``payment_bank``."""
        aliases = self.code_list("bank_alias").withColumnsRenamed(
            {"code": "payment_bank", "label": "bank"}
        )
        return canonicalize(df, aliases, "payment_bank", "bank")

    def with_card(self, df: DataFrame) -> DataFrame:
        """Add ``card_level``, ``issuer`` and ``own_bank`` (issued by the group's bank) from the card's BIN."""
        by_bin = self.code_list("card_bin").groupBy(F.col("code").alias("bin_card_id"))
        issuer = F.when(
            F.bool_or(F.upper("label").contains(business.OWN_BANK)), OWN_ISSUER
        ).otherwise(OTHER_ISSUER)
        bin_lookup = by_bin.agg(
            F.min("subcode").alias("card_level"), issuer.alias("issuer")
        )
        enriched = skew_join(df, bin_lookup, ["bin_card_id"]).fillna(
            UNKNOWN_ISSUER, "issuer"
        )
        return enriched.withColumn("own_bank", F.col("issuer") == OWN_ISSUER)


@dataclass(frozen=True)
class _StagedInputs(Inputs):
    staged: DataFrame

    def lines(self, period: Period | None = None) -> DataFrame:
        return (
            self.staged
            if period is None
            else self.staged.filter(period.contains("transaction_date"))
        )
