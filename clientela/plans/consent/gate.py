"""Pre-load data quality checks for the consent feed."""

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.operators.integrity import check_keys, gate_decisions, gate_status
from clientela.plans.consent.events import FEED_KEY, IDENTITY_KEY
from clientela.session import run_concurrently
from clientela.sources.control import build_date_spine, to_local_dataframe
from clientela.sources.warehouse import Warehouse

# Check types: the file arrived, keys are unique, keys are not null.
FRESHNESS = "actualidad"
DUPLICATES = "duplicados"
NULL_KEYS = "llave_nula"


class ConsentGate:
    """Checks that the previous day's file arrived, and counts null and duplicate keys in it and in the identity map.

    Only a missing file stops a run, because the load itself drops null keys and deduplicates.
    """

    def __init__(self, identity: DataFrame, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._identity = identity
        self.results = warehouse.table("consent_gate_results")
        self.decisions = warehouse.table("consent_gate_decisions")

    def evaluate(self, feed_df: DataFrame, period: Period) -> DataFrame:
        """Return one result per rule and run date in ``period``, computed in a single pass over ``feed_df``."""
        days = build_date_spine(self._spark, period, "run_date").withColumn(
            "file_date", F.date_sub("run_date", 1)
        )
        counts = days.join(
            check_keys(feed_df, FEED_KEY, by=["file_date"]), "file_date", "left"
        ).fillna(0)

        identity_counts = self._identity_counts
        rules = (
            _rule_result(1, FRESHNESS, F.col("row_count"), 0),
            _rule_result(2, DUPLICATES, F.col("row_count"), F.col("surplus_rows")),
            _rule_result(3, NULL_KEYS, F.col("row_count"), F.col("null_key_rows")),
            _rule_result(
                4, DUPLICATES, identity_counts.row_count, identity_counts.surplus_rows
            ),
            _rule_result(
                5, NULL_KEYS, identity_counts.row_count, identity_counts.null_key_rows
            ),
        )
        should_stop = (F.col("check_type") == FRESHNESS) & (
            F.col("records_evaluated") == 0
        )
        status_columns = {
            "status": gate_status(should_stop | (F.col("records_affected") > 0)),
            "stop_process": should_stop,
            "stop_reason": F.when(
                should_stop,
                F.concat(
                    F.lit("no consent rows for "), F.col("file_date").cast("string")
                ),
            ),
        }
        results = counts.select(
            "run_date", "file_date", F.inline(F.array(*rules))
        ).withColumns(status_columns)
        return to_local_dataframe(
            results.drop("file_date"), len(rules) * len(period.days()), "gate results"
        )

    def record(self, results: DataFrame) -> None:
        """Append the results of ``evaluate`` and each run date's gate decision to the history tables."""
        audit_columns = {
            "check_id": F.lit(uuid.uuid4().hex),
            "checked_at": F.current_timestamp(),
        }
        results = results.coalesce(1)
        run_concurrently(
            self._spark,
            lambda: self.results.append(results.withColumns(audit_columns)),
            lambda: self.decisions.append(
                gate_decisions(results, "run_date", "rule_no").withColumns(
                    audit_columns
                )
            ),
        )

    @cached_property
    def _identity_counts(self) -> Row:
        """Key check counts for the identity map, cached because it is far larger than a file and the same for every date."""
        return check_keys(self._identity, IDENTITY_KEY).first()


def _rule_result(
    rule_no: int, check_type: str, evaluated: Column | int, affected: Column | int
) -> Column:
    return F.struct(
        *alias_columns(
            rule_no=F.lit(rule_no),
            check_type=F.lit(check_type),
            records_evaluated=F.lit(evaluated).cast("bigint"),
            records_affected=F.lit(affected).cast("bigint"),
        )
    )
