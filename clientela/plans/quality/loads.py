"""Data quality checks on loaded tables: validation rules, key integrity, completeness and freshness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import (
    FIRST_MONTH,
    MINOR_COMPANY_CODES,
    RETAIL_COMPANY_CODES,
    RUN_DATE,
)
from clientela.functions.dates import Period
from clientela.functions.parsing import NUMBER_PATTERN
from clientela.operators import quality
from clientela.operators.integrity import (
    check_freshness,
    check_load,
    match_coverage,
    summarize_run_history,
)
from clientela.operators.joins import skew_join
from clientela.operators.rows import union_all
from clientela.operators.validation import find_missing_days
from clientela.plans.inputs import Inputs
from clientela.plans.scorecard import Scorecard
from clientela.sources.tables import read_with_inferred_schema, read_table
from clientela.sources.warehouse import Warehouse

TABLE_KEYS = {
    "ticket_lines": ("company_id", "transaction_id", "product_item_seq"),
    "ticket_payments": ("payment_id",),
    "party_identity": ("party_id", "company_id"),
    "product_snapshots": ("company_id", "product_item_id", "process_date"),
    "contact_points": ("id", "company_id", "process_date"),
}

TICKET_RULES = (
    quality.not_null("R1", "transaction_id"),
    quality.unique("R2", TABLE_KEYS["ticket_lines"]),
    quality.matches_regex(
        "R3", "product_item_amount", NUMBER_PATTERN, criticality="high"
    ),
    quality.in_range("R4", "net", low=0, criticality="medium"),
    quality.accepted_values(
        "R5", "company_id", RETAIL_COMPANY_CODES, criticality="low"
    ),
    quality.foreign_key(
        "R6", ["id"], "party_identity", criticality="high", threshold_pct=98
    ),
)

QUALITY_GATE_TABLES = ("ticket_lines", "ticket_payments")


def ticket_rule_scores(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Score each daily load of ticket lines against the stored rules. A failed critical rule blocks the load.

    If ``since`` is set, only loads on or after that date are scored.
    """
    inputs = Inputs(spark, data_dir)
    lines = (
        inputs.lines()
        if since is None
        else inputs.lines().filter(F.col("process_date") >= since)
    )
    reference_tables = {"party_identity": inputs.table("party_identity")}
    scores = Scorecard(Warehouse.open(spark, database)).score(
        "ticket_lines", lines, TICKET_RULES, related=reference_tables
    )
    return scores.join(
        quality.quality_verdict(scores, ["process_date"]), "process_date"
    ).select(
        "process_date",
        "rule_id",
        F.col("threshold_pct").cast("int"),
        "total_records",
        "invalid_records",
        "pct_compliance",
        "dq_status",
        "load_blocked",
    )


def load_acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each loaded table based on its expected columns, process dates and key integrity."""

    def validate_table(table_name: str) -> DataFrame:
        expected_columns = read_table(spark, data_dir, table_name).columns
        check_results = check_load(
            read_with_inferred_schema(spark, data_dir, table_name),
            TABLE_KEYS[table_name],
            "process_date",
            expected_columns,
        )
        return check_results.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(map(validate_table, TABLE_KEYS))


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with no loaded sales for each company and month."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return find_missing_days(
        lines,
        "company_id",
        "transaction_date",
        RETAIL_COMPANY_CODES + MINOR_COMPANY_CODES,
    )


def freshness_gate_history(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    start: date = FIRST_MONTH,
    end: date = RUN_DATE,
) -> DataFrame:
    """Log the daily freshness check for each source table and company, and summarize how often it blocked a load.

    The log is append-only, so previously logged runs keep their original status.
    """
    group_keys = ["source_table", "company_id"]
    run_period = Period(start, end)
    loads = union_all(
        read_table(spark, data_dir, table_name).select(
            F.lit(table_name).alias("source_table"), "company_id", "process_date"
        )
        for table_name in QUALITY_GATE_TABLES
    )
    results = check_freshness(
        loads.dropna(subset=["company_id"]), group_keys, "process_date", run_period
    )
    gate_log = (
        Warehouse.open(spark, database)
        .table("freshness_gate_log", cluster_by=group_keys)
        .ensure(results.schema)
    )
    gate_log.append(
        results.join(gate_log.read(), [*group_keys, "run_date"], "left_anti")
    )
    return summarize_run_history(gate_log.read(), group_keys, run_period)


def buyer_identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers found in ``party_identity``, by month and company."""
    inputs = Inputs(spark, data_dir)
    buyers = inputs.lines().select("month_start", "company_id", "id").distinct()
    known_ids = (
        inputs.table("party_identity")
        .select("id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    coverage = match_coverage(
        skew_join(buyers, known_ids, ["id"]),
        ["id"],
        F.col("known"),
        ["month_start", "company_id"],
    )
    return coverage.withColumnsRenamed(
        {"keys": "buyers", "matched_keys": "known_buyers"}
    )
