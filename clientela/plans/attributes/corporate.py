"""The corporate attribute table: monthly attributes of each person across the whole group."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import (
    OWN_BANK,
    PHARMACY_COMPANY_CODES,
    REPORT_MONTH,
    RETAIL_COMPANY_CODES,
)
from clientela.functions import alias_columns
from clientela.functions.dates import (
    Period,
    month_end,
    calendar_months_between,
    require_month_start,
    shift_month,
)
from clientela.functions.numbers import to_flag, from_cents, coalesce_zero, to_cents
from clientela.functions.parsing import read_number
from clientela.operators.segments import trend_direction
from clientela.plans.attributes.history import overwrite_months, read_attributes
from clientela.plans.inputs import CREDIT, Inputs, latest_contract_month
from clientela.sources.warehouse import Table, Warehouse

QUARTER_MONTHS = 3

_KEY_COLUMNS = ["process_date", "id"]


def corporate_table(warehouse: Warehouse) -> Table:
    """Return the corporate attribute table, which has one row per month and person."""
    return warehouse.customer_table("corporate_attributes")


def corporate_attributes(
    inputs: Inputs, months: Period, credit_month: date
) -> DataFrame:
    """Build membership flags, contact flags and pharmacy trends for everyone in each month's demographic snapshot.

    ``member_<company>`` flags any ticket line at that company in the month, and ``member_wallet`` any wallet payment.
    ``member_bank`` flags a loan from the group's bank in that month's credit report, falling back to the
    ``credit_month`` report for later months. The contact flags do not take authorization into account.
    """
    month_starts = months.months()
    in_months = F.col("process_date").isin(month_starts)
    people = (
        inputs.table("person_snapshots")
        .filter(in_months)
        .select(*_KEY_COLUMNS)
        .distinct()
    )
    contacts = inputs.table("contact_points").filter(in_months).groupBy(*_KEY_COLUMNS)
    contacts = contacts.agg(
        *alias_columns(
            has_email=F.count("hash_email") > 0, has_phone=F.count("cell_phone") > 0
        )
    )
    wallet_payments = inputs.payments(
        Period(months.start, month_end(months.end))
    ).filter(F.col("tender") == "wallet")

    report_dates = {month: min(month, credit_month) for month in month_starts}
    loans = inputs.table("contract_reports").filter(
        F.col("report_date").isin(*report_dates.values())
    )
    loans = loans.filter(
        (F.col("contract_kind") == CREDIT) & (F.col("provider") == OWN_BANK)
    )
    target_months = F.array(
        *(
            F.when(F.col("report_date") == report_date, month)
            for month, report_date in report_dates.items()
        )
    )

    def flag_members(df: DataFrame, month: Column, flag_name: str) -> DataFrame:
        return (
            df.select(month.alias("process_date"), "id")
            .distinct()
            .withColumn(flag_name, F.lit(True))
        )

    sources = (
        _purchase_metrics(inputs, months),
        flag_members(wallet_payments, F.col("month_start"), "member_wallet"),
        flag_members(loans, F.explode(F.array_compact(target_months)), "member_bank"),
        contacts,
    )
    for source in sources:
        people = people.join(source, _KEY_COLUMNS, "left")
    member_flags = {
        f"member_{suffix}": to_flag(f"member_{suffix}")
        for suffix in (*RETAIL_COMPANY_CODES, "wallet", "bank")
    }
    return people.select(
        *_KEY_COLUMNS,
        *alias_columns(**member_flags, member_any=F.greatest(*member_flags.values())),
        *(to_flag(name).alias(name) for name in ("has_email", "has_phone")),
        *(
            coalesce_zero(from_cents(F.col(name))).alias(name)
            for name in ("margin", "margin_prior")
        ),
        *(
            _quarterly_trend(name).alias(f"{name}_trend")
            for name in ("margin", "amount", "tickets")
        ),
    )


def _purchase_metrics(inputs: Inputs, months: Period) -> DataFrame:
    """Compute company membership and current and ``_prior`` quarter pharmacy metrics per month and customer.

    A metric is null if it has no input values. Lines are pre-aggregated to tickets to mitigate skew, so that the
    ticket count for a high-volume customer is spread across many tasks.
    """
    lines = inputs.retail_lines(
        Period(shift_month(months.start, 1 - 2 * QUARTER_MONTHS), month_end(months.end))
    )
    is_pharmacy = F.col("company_id").isin(*PHARMACY_COMPANY_CODES)
    months_ago = calendar_months_between("process_date", "month_start")
    last_month = F.add_months(
        "month_start", F.when(is_pharmacy, 2 * QUARTER_MONTHS - 1).otherwise(0)
    )
    cents = {
        "margin": to_cents(read_number("product_item_profit")),
        "amount": to_cents("net"),
    }
    lines = lines.withColumns(
        {name: F.when(is_pharmacy, value) for name, value in cents.items()}
    )
    target_months = F.sequence("month_start", last_month, F.expr("INTERVAL 1 MONTH"))
    lines = lines.withColumn("process_date", F.explode(target_months))

    quarters = {"": months_ago < QUARTER_MONTHS, "_prior": months_ago >= QUARTER_MONTHS}
    aggregates = {
        name + suffix: F.sum(F.when(in_quarter, F.col(name)))
        for suffix, in_quarter in quarters.items()
        for name in cents
    }
    for suffix, in_quarter in quarters.items():
        aggregates[f"tickets{suffix}"] = F.max(
            F.when(is_pharmacy & in_quarter, to_flag(F.isnotnull("transaction_id")))
        )
    pharmacy_ticket_id = F.when(is_pharmacy, F.col("transaction_id"))
    tickets = lines.filter(months.contains("process_date")).groupBy(
        *_KEY_COLUMNS, "company_id", pharmacy_ticket_id
    )
    tickets = tickets.agg(
        *alias_columns(in_month=F.bool_or(months_ago == 0), **aggregates)
    )
    member_flags = {
        f"member_{code}": F.bool_or(F.col("in_month") & (F.col("company_id") == code))
        for code in RETAIL_COMPANY_CODES
    }
    return tickets.groupBy(*_KEY_COLUMNS).agg(
        *alias_columns(**member_flags, **{name: F.sum(name) for name in aggregates})
    )


def _quarterly_trend(metric: str) -> Column:
    """Return the quarter-over-quarter trend, or null if the metric is null in both quarters."""
    prior = f"{metric}_prior"
    return F.when(
        F.coalesce(metric, prior).isNotNull(),
        trend_direction(F.zeroifnull(metric), F.zeroifnull(prior)),
    )


def load_corporate_attributes(
    inputs: Inputs,
    warehouse: Warehouse,
    months: Period,
    credit_month: date | None = None,
) -> None:
    """Overwrite the given months. ``credit_month`` defaults to the latest credit report as of the reporting month."""
    attributes = corporate_attributes(
        inputs,
        months,
        credit_month or latest_contract_month(max(months.end, REPORT_MONTH)),
    )
    overwrite_months(
        corporate_table(warehouse), attributes, months.months(), "person_snapshots"
    )


def corporate_attribute_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_month: date | None = None,
    month: date = REPORT_MONTH,
    credit_month: date | None = None,
) -> DataFrame:
    """Load each person's monthly company memberships, contact flags, and pharmacy margin, spend and visit trends.

    Overwrites the months from ``first_month`` (default: the month before ``month``) through ``month``. A trend is
    ``UP`` or ``DOWN`` if the last three months differ from the previous three by more than 10%, and null if there are
    no pharmacy lines in any of the six. Margin is the sum of line profit, which only some lines have; if none do,
    the margin is 0 and its trend is null.
    """
    warehouse = Warehouse.open(spark, database)
    months = Period(
        require_month_start(first_month or shift_month(month, -1)),
        require_month_start(month),
    )
    load_corporate_attributes(Inputs(spark, data_dir), warehouse, months, credit_month)
    return read_attributes(corporate_table(warehouse))
