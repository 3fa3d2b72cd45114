"""Transformations from raw consent rows to events, grants and active consents. This module writes no tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.business import BANK_COMPANY_CODES
from clientela.functions import alias_columns
from clientela.functions.labels import empty_to_null, case_when
from clientela.functions.numbers import holds, percent
from clientela.functions.parsing import parse_date
from clientela.operators.bloom import BloomFilter
from clientela.operators.joins import is_broadcastable, skew_join, with_group_totals
from clientela.operators.rows import keep_latest
from clientela.sources.tables import CONSENT_FIELDS, parse_column_names
from clientela.sources.workspace import materialize

FEED_KEY = ("party_id", "consent_transaction_id")
IDENTITY_KEY = ("party_id", "company_id")
PARTITION_COLUMNS = ("consent_date", "company_id")

# The event table's existing schema uses different names for three of the feed's columns.
FEED_TO_EVENT_COLUMNS = {
    "consent_transaction_id": "conset_transaction_id",
    "party_id": "customer_id",
    "consent_id": "conset_id",
}
EVENT_TO_FEED_COLUMNS = {
    event_column: feed_column
    for feed_column, event_column in FEED_TO_EVENT_COLUMNS.items()
}
EVENT_KEY = tuple(FEED_TO_EVENT_COLUMNS[field] for field in FEED_KEY)

EVENT_FIELDS = """
    process_date date, company_id string, company_name string, business_unit_id string, business_unit string,
    conset_transaction_id string, customer_id string, id string, conset_id string, documento_legal_id string,
    approval_channel_id string, employee_id string, place_id string, consent_type string, consent_date date,
    signed_document string"""
GRANT_FIELDS = """
    process_date date, company_id string, company_name string, business_unit_id string, business_unit string,
    id string, documento_legal_id string, approval_channel_id string, approval_channel_name string,
    employee_id string, place_id string, consent_date date, signed_document string"""
EVENT_COLUMNS = parse_column_names(EVENT_FIELDS)
GRANT_COLUMNS = parse_column_names(GRANT_FIELDS)

# The consent purpose that allows group-wide use of a person's data, and the event type that grants a purpose.
GROUP_PURPOSE = "CP_2"
GRANTED = "otorgado"

# Row classification outcomes, in evaluation order.
NULL_KEY = "null_key"
OTHER_COMPANY = "other_company"
BAD_DATE = "bad_date"
UNMATCHED = "unmatched"
STAGED = "staged"


def get_latest_identities(
    identity: DataFrame, parties: DataFrame, backfill: bool = False
) -> DataFrame:
    """Return the ``id`` from the latest identity record of each bank customer in ``parties``.

    A daily file usually has few customers, so Spark broadcasts their keys and filters the identity map
    before the shuffle. If the keys are too large to broadcast, which is assumed for a ``backfill``, a
    bounded-size Bloom filter prefilters the identity map instead.
    """
    versions = identity.filter(F.col("company_id").isin(*BANK_COMPANY_CODES)).select(
        *IDENTITY_KEY, "process_date", "id"
    )
    keys = parties.select(*IDENTITY_KEY).distinct()
    if backfill or not is_broadcastable(keys):
        versions = BloomFilter.of(parties, IDENTITY_KEY).sift(versions)
    latest = keep_latest(versions, IDENTITY_KEY, ["process_date"])
    return latest.join(keys, list(IDENTITY_KEY), "left_semi").drop("process_date")


def classify_events(feed: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the latest version of each event per file, with its ``id``, ``outcome`` and ``versions`` count.

    Company and date are validated after deduplication, so an older version is never loaded in place of a
    newer one that is out of scope.
    """
    rows = feed.select(
        "file_date", *(empty_to_null(field).alias(field) for field in CONSENT_FIELDS)
    )
    latest = keep_latest(
        rows, ["file_date", *FEED_KEY], ["consent_date_time"], versions=F.count("*")
    )
    identities = get_latest_identities(identity, rows).withColumn("known", F.lit(True))
    outcome = case_when(
        [
            (F.isnull("party_id") | F.isnull("consent_transaction_id"), NULL_KEY),
            (~holds(F.col("company_id").isin(*BANK_COMPANY_CODES)), OTHER_COMPANY),
            (parse_date("consent_date").isNull(), BAD_DATE),
            (F.isnull("known"), UNMATCHED),
        ],
        STAGED,
    )
    return (
        skew_join(latest, identities, IDENTITY_KEY)
        .withColumn("outcome", outcome)
        .drop("known")
    )


def load_funnel_counts(classified: DataFrame) -> DataFrame:
    """Return each file's row counts by outcome and its customer identity match rate."""
    outcome = F.col("outcome")
    versions = F.col("versions")
    # Identities are matched per customer, so no customer has both of these outcomes.
    customer = F.when(outcome.isin(UNMATCHED, STAGED), F.struct(*IDENTITY_KEY)).alias(
        "customer"
    )
    groups = classified.groupBy("file_date", "outcome", customer)
    groups = groups.agg(*alias_columns(versions=F.sum(versions), kept=F.count("*")))

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return groups.groupBy("file_date").agg(
        F.sum(versions).alias("raw_rows"),
        sum_if(versions, outcome == NULL_KEY).alias("null_key_rows"),
        sum_if(versions - F.col("kept"), outcome != NULL_KEY).alias("duplicate_rows"),
        *(
            sum_if(F.col("kept"), outcome == name).alias(f"{name}_rows")
            for name in (OTHER_COMPANY, BAD_DATE, UNMATCHED, STAGED)
        ),
        F.count("customer").alias("parties"),
        percent(F.count_if(outcome == STAGED), F.count("customer")).alias("match_pct"),
    )


def staged_events(classified: DataFrame) -> DataFrame:
    """Return the staged rows conformed to the event table schema, plus their ``file_date``."""
    staged = classified.filter(F.col("outcome") == STAGED).withColumnsRenamed(
        FEED_TO_EVENT_COLUMNS
    )
    typed = staged.withColumns(
        {column: parse_date(column) for column in ("process_date", "consent_date")}
    )
    return typed.select(*EVENT_COLUMNS, "file_date")


def keep_latest_file_events(events: DataFrame) -> DataFrame:
    """Keep only the events from each partition's latest file, matching the result of sequential daily loads."""
    with_last_file = with_group_totals(
        events, PARTITION_COLUMNS, last_file_date=F.max("file_date")
    )
    return with_last_file.filter(F.col("file_date") == F.col("last_file_date")).drop(
        "last_file_date"
    )


def is_grant() -> Column:
    """Return a predicate for events that grant consent to group-wide use of the person's data."""
    return (F.col("conset_id") == GROUP_PURPOSE) & (F.col("consent_type") == GRANTED)


def grants(events: DataFrame) -> DataFrame:
    """Return one row per event in which a bank customer grants group-wide consent."""
    grant_events = events.filter(
        is_grant() & F.col("company_id").isin(*BANK_COMPANY_CODES)
    )
    return grant_events.withColumn(
        "approval_channel_name", F.lit(None).cast("string")
    ).select(*GRANT_COLUMNS)


def decisions(feed: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the consent decisions that the event table would contain after loading the entire feed."""
    staged = staged_events(classify_events(feed, identity))
    return keep_latest_file_events(
        materialize(
            staged.select(
                *PARTITION_COLUMNS, "file_date", "id", "conset_id", "consent_type"
            )
        )
    )


def get_active_grants(events: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``granted_on`` for each person, company and purpose whose latest event up to ``as_of`` is a grant.

    Events have a date but no time, so any non-grant event overrides a grant on the same day.
    """
    valid_events = events.dropna(subset=["id", "conset_id"])
    if as_of is not None:
        valid_events = valid_events.filter(F.col("consent_date") <= as_of)
    keys = ["id", "company_id", "consent_id"]
    refused = ~holds(F.col("consent_type") == GRANTED)
    history = valid_events.withColumnsRenamed(EVENT_TO_FEED_COLUMNS).select(
        *keys, "consent_date", refused.alias("refused")
    )
    latest = keep_latest(history, keys, ["consent_date", "refused"])
    return latest.filter(~F.col("refused")).select(
        *keys, F.col("consent_date").alias("granted_on")
    )
