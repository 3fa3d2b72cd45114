"""The warehouse's data quality rules and the control table that stores their results."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.partition_counts import PartitionCountCache
from clientela.operators.quality import (
    Rule,
    grade_counts,
    score_rules,
    load_or_seed_rules,
)
from clientela.plans.batches import MAX_DAYS
from clientela.session import run_concurrently
from clientela.sources.control import to_local_dataframe
from clientela.sources.warehouse import Partition, Table, Warehouse

RESULT_SCHEMA = """
    process_date date, rule_id string, total_records bigint, invalid_records bigint, criticality string,
    threshold_pct double, pct_compliance decimal(5,2), dq_status string, target string, run_id string,
    scored_at timestamp"""


class Scorecard:
    """Scores tables against the rules in ``quality_rules`` and appends the results to ``quality_results``."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.rule_table = warehouse.table("quality_rules")
        self.results = warehouse.table("quality_results")
        self._warehouse = warehouse
        self._rules: dict[str, list[Rule]] = {}
        self._counts: dict[str, PartitionCountCache] = {}
        self._scored_in_run: set[str] | None = None

    def rules(self, target: str, default_rules: Sequence[Rule]) -> list[Rule]:
        """Return the target's active rules, seeding ``default_rules`` if it has none. Cached after the first read."""
        if target not in self._rules:
            self._rules[target] = load_or_seed_rules(
                self.rule_table, target, default_rules
            )
        return self._rules[target]

    def score(
        self,
        target: str,
        df: DataFrame,
        default_rules: Sequence[Rule],
        process_date: date | None = None,
        related: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Score ``df``, append one result per rule and date, and return the appended rows.

        If ``process_date`` is given, all of ``df`` is scored under that date. Otherwise, each value of its
        ``process_date`` column is scored separately.
        """
        rules = self.rules(target, default_rules)
        group_cols = [] if process_date else ["process_date"]
        scores = to_local_dataframe(
            score_rules(df, rules, group_cols, related),
            len(rules) * MAX_DAYS,
            "quality results",
        )
        return self._record(target, scores, process_date)

    def score_table(
        self,
        table: Table,
        default_rules: Sequence[Rule],
        process_date: date,
        related: Mapping[str, DataFrame] | None = None,
        replaced: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Score a whole partitioned table like ``score``, reading only what has changed since it was last scored.

        Once a table is scored in a ``run_of_loads`` block, only its ``replaced`` partitions are assumed to change.
        """
        target = table.name.rpartition(".")[2]
        scored_targets = self._scored_in_run
        rules = self.rules(target, default_rules)
        count_cache = self._counts.setdefault(
            target,
            PartitionCountCache(table, self._warehouse.table(f"{target}_rule_counts")),
        )
        scores = grade_counts(
            count_cache.totals(
                rules, related, replaced if target in (scored_targets or ()) else None
            ),
            rules,
        )
        if scored_targets is None:
            return run_concurrently(
                table.spark,
                lambda: self._record(target, scores, process_date),
                count_cache.save,
            )[0]
        scored_targets.add(target)
        return self._record(target, scores, process_date)

    @contextmanager
    def run_of_loads(self) -> Iterator[None]:
        """Defer saving the partition counts until the block exits. Results are still appended after each load.

        The caller must be the only writer of its tables, score every load and stop at the first failure. If the block
        raises, the counts are not saved, and the next scoring saves or recomputes them.
        """
        scored_targets = self._scored_in_run = set()
        try:
            yield
        finally:
            self._scored_in_run = None
        run_concurrently(
            self._warehouse.spark,
            *(self._counts[target].save for target in scored_targets),
        )

    def _record(
        self, target: str, scores: DataFrame, process_date: date | None
    ) -> DataFrame:
        audit_columns = {
            "target": target,
            "run_id": uuid.uuid4().hex,
            "scored_at": datetime.now(UTC),
        }
        if process_date:
            audit_columns["process_date"] = process_date
        scores = scores.withColumns(
            {name: F.lit(value) for name, value in audit_columns.items()}
        )
        self.results.append(scores.coalesce(1))
        return scores
