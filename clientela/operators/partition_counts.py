"""Table-level data quality counts, computed incrementally from cached per-partition counts.

Each cache entry is keyed by the partition's file version and the rule's fingerprint, so entries are immutable and can
only become obsolete, never incorrect. Counts are computed only on a cache miss, which after a load means the replaced
partitions. This also handles runs that failed between writing and scoring, loads by other jobs, and edited rules.
An emptied partition has no version and is excluded from the totals.

A run with many loads lists the table's files once, then lists only the partitions it replaces. The cache table is
compacted to its active entries whenever it has too many files, so neither cost grows with the number of loads.
"""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.joins import is_broadcastable
from clientela.operators.quality import Rule, count_violations
from clientela.sources.control import collect_bounded, literal_table
from clientela.sources.warehouse import Partition, Table, as_text

_KEY_SCHEMA = (
    "partition array<string>, version string, rule_id string, definition string"
)
_COUNTS_SCHEMA = "total_records bigint, invalid_records bigint"


class _CacheKey(NamedTuple):
    partition: Partition
    version: str
    rule_id: str
    definition: str


class PartitionCountCache:
    """Cache of rule counts per partition of ``table``, persisted to ``cache_table`` in at most ``most_files`` files.

    Active entries are small (two numbers per partition and rule), so they are loaded once and held on the driver.
    """

    def __init__(self, table: Table, cache_table: Table, most_files: int = 32) -> None:
        self._table = table
        self._ledger = cache_table
        self._most_files = most_files
        self._versions: dict[Partition, str] | None = None
        self._known: dict[_CacheKey, tuple[int, int]] | None = None
        self._unsaved: set[_CacheKey] = set()

    def totals(
        self,
        rules: Sequence[Rule],
        related: Mapping[str, DataFrame] | None = None,
        changed: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``count_violations`` for the table's current state.

        Rules that cannot be evaluated per partition require a full table scan. To avoid listing unchanged
        partitions, pass every partition modified since the previous call as ``changed``.
        """
        self._list(changed)
        partition_rules = [
            rule for rule in rules if rule.splits_by(self._table.partition_by)
        ]
        totals = {rule.rule_id: (0, 0) for rule in partition_rules}
        for key, (total, invalid) in self._current(partition_rules).items():
            totals[key.rule_id] = (
                totals[key.rule_id][0] + total,
                totals[key.rule_id][1] + invalid,
            )
        counts = [(rule_id, *sums) for rule_id, sums in totals.items()]
        if table_rules := [rule for rule in rules if rule not in partition_rules]:
            counts += collect_bounded(
                count_violations(self._table.read(), table_rules, (), related),
                len(table_rules),
                "rule counts",
            )
        return literal_table(
            self._table.spark, counts, f"rule_id string, {_COUNTS_SCHEMA}"
        )

    def save(self) -> None:
        """Persist unsaved active entries to the cache table. Entries lost before saving are simply recomputed."""
        if not self._unsaved:
            return
        if (
            self._ledger.exists()
            and len(self._ledger.read().inputFiles()) >= self._most_files
        ):
            self._ledger.replace(self._entries(self._known))
        else:
            self._ledger.append(self._entries(self._unsaved))
        self._unsaved = set()

    def _entries(self, keys: Collection[_CacheKey]) -> DataFrame:
        entries = [(*key, *self._known[key]) for key in keys]
        return literal_table(
            self._table.spark, entries, f"{_KEY_SCHEMA}, {_COUNTS_SCHEMA}"
        ).coalesce(1)

    def _list(self, changed: Collection[Partition] | None) -> None:
        if changed is None or self._versions is None:
            self._versions = self._table.versions()
        else:
            unchanged = self._versions.keys() - set(map(as_text, changed))
            self._versions = {
                partition: self._versions[partition] for partition in unchanged
            } | self._table.versions(changed)

    def _current(self, rules: Sequence[Rule]) -> dict[_CacheKey, tuple[int, int]]:
        fingerprints = [(rule.rule_id, _rule_fingerprint(rule)) for rule in rules]
        active_keys = [
            _CacheKey(*version, *rule)
            for version in self._versions.items()
            for rule in fingerprints
        ]
        cached_counts = (
            self._stored(active_keys) if self._known is None else self._known
        )
        if missing_keys := [key for key in active_keys if key not in cached_counts]:
            cached_counts = cached_counts | self._count(missing_keys, rules)
        self._known = {key: cached_counts[key] for key in active_keys}
        self._unsaved = self._unsaved.union(missing_keys) & self._known.keys()
        return self._known

    def _stored(
        self, active_keys: Sequence[_CacheKey]
    ) -> dict[_CacheKey, tuple[int, int]]:
        if not self._ledger.exists():
            return {}
        active_df = self._ledger.read().join(
            literal_table(self._table.spark, active_keys, _KEY_SCHEMA),
            list(_CacheKey._fields),
        )
        rows = collect_bounded(
            active_df.distinct(), len(active_keys), "stored rule counts"
        )
        return {
            _CacheKey(tuple(partition), *rest): (total, invalid)
            for partition, *rest, total, invalid in rows
        }

    def _count(
        self, missing_keys: Sequence[_CacheKey], rules: Sequence[Rule]
    ) -> dict[_CacheKey, tuple[int, int]]:
        """Compute rule counts for the partitions with cache misses."""
        partitions = {key.partition for key in missing_keys}
        partition_cols = self._table.partition_by
        changed_df = self._table.read(partitions)
        # For a few megabytes of input, a single task is faster than the overhead of a shuffle.
        counts_df = count_violations(
            changed_df.coalesce(1) if is_broadcastable(changed_df) else changed_df,
            rules,
            partition_cols,
        )
        counts_df = counts_df.withColumns(
            {column: F.col(column).cast("string") for column in partition_cols}
        )
        rows = collect_bounded(counts_df, len(partitions) * len(rules), "rule counts")
        counts = {
            (tuple(partition), rule_id): (total, invalid)
            for *partition, rule_id, total, invalid in rows
        }
        if unexpected_partitions := {partition for partition, _ in counts} - partitions:
            raise ValueError(
                f"{self._table.name} has partitions whose folders spell their values otherwise: {unexpected_partitions}"
            )
        return {
            key: counts.get((key.partition, key.rule_id), (0, 0))
            for key in missing_keys
        }


def _rule_fingerprint(rule: Rule) -> str:
    """Hash the rule fields that affect its counts. The threshold is excluded because it has no effect on them."""
    return hashlib.sha256(
        repr((rule.kind.value, rule.expression, rule.columns)).encode()
    ).hexdigest()[:32]
