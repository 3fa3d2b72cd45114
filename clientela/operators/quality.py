"""Data quality rules: store them in a table, score a DataFrame against them and flag invalid rows."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.labels import empty_to_null, case_when, map_values
from clientela.functions.numbers import to_flag, percent, rounded_percent
from clientela.operators.joins import skew_join
from clientela.operators.rows import union_all
from clientela.sources.control import collect_bounded, literal_table
from clientela.sources.warehouse import Table, sql_text

CRITICAL = "critical"

# Default compliance threshold (percent) per criticality, used when a rule does not set its own.
THRESHOLDS = {CRITICAL: 100.0, "high": 99.0, "medium": 95.0, "low": 85.0}

# A rule that misses its threshold by at most this many percentage points warns instead of failing.
WARNING_MARGIN = 5

MAX_RULES = 10_000

RULE_SCHEMA = """
    rule_id string, description string, kind string, expression string, columns array<string>,
    criticality string, threshold_pct double, is_active boolean"""

# A condition that depends on the current time or another table can give a different result for an unchanged row.
_EXTERNAL_INPUT_PATTERN = re.compile(
    r"\b(current_\w+|curdate|now|localtimestamp|unix_timestamp|select)\b", re.IGNORECASE
)

FLAG_SCHEMA = "dq_flag_ind bigint, dq_config_id string, dq_control_msg string"


class RuleKind(StrEnum):
    """The rule type, which determines how ``expression`` and ``columns`` are interpreted."""

    ROW = "row"
    UNIQUE = "unique"
    PARENT = "parent"
    QUERY = "query"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. The factory functions below accept ``criticality``, ``threshold_pct`` and ``is_active``."""

    rule_id: str
    description: str
    kind: RuleKind
    expression: str | None = None
    columns: tuple[str, ...] = ()
    criticality: str = CRITICAL
    threshold_pct: float | None = None
    is_active: bool = True

    @property
    def threshold(self) -> float:
        """The rule's threshold, falling back to the default for its criticality."""
        return (
            THRESHOLDS[self.criticality]
            if self.threshold_pct is None
            else float(self.threshold_pct)
        )

    def splits_by(self, columns: Collection[str]) -> bool:
        """Return whether the rule can be evaluated independently per partition of ``columns`` and the counts summed."""
        if self.kind == RuleKind.ROW:
            return not _EXTERNAL_INPUT_PATTERN.search(self.expression)
        return self.kind != RuleKind.PARENT and set(columns) <= set(self.columns)


def invalid_when(rule_id: str, description: str, condition: str, **options) -> Rule:
    """Build a row-level rule that treats a row as invalid when the Spark SQL ``condition`` is true."""
    return Rule(rule_id, description, RuleKind.ROW, condition, **options)


def not_null(rule_id: str, column: str, **options) -> Rule:
    """Build a completeness rule: the column must not be null."""
    return invalid_when(rule_id, f"{column} is null", f"{column} IS NULL", **options)


def accepted_values(
    rule_id: str, column: str, values: Sequence[str], **options
) -> Rule:
    """Build a domain rule: the column must be null or one of ``values``."""
    condition = f"{column} NOT IN ({', '.join(map(sql_text, values))})"
    return invalid_when(
        rule_id, f"{column} is none of {', '.join(values)}", condition, **options
    )


def in_range(
    rule_id: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    **options,
) -> Rule:
    """Build an accuracy rule: the column must be null or within the inclusive bounds. One bound may be omitted."""
    conditions = [
        f"{column} {op} {bound}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    if not conditions:
        raise ValueError("a range rule needs at least one bound")
    return invalid_when(
        rule_id, " or ".join(conditions), " OR ".join(conditions), **options
    )


def matches_regex(rule_id: str, column: str, pattern: str, **options) -> Rule:
    """Build a format rule: the column must be null or match the regular expression."""
    condition = f"{column} NOT RLIKE {sql_text(pattern)}"
    return invalid_when(rule_id, f"{column} has the wrong form", condition, **options)


def unique(rule_id: str, columns: Sequence[str], **options) -> Rule:
    """Build a uniqueness rule: each duplicated key counts as one invalid record. Nulls compare equal."""
    description = f"several rows share {', '.join(columns)}"
    return Rule(
        rule_id, description, RuleKind.UNIQUE, columns=tuple(columns), **options
    )


def foreign_key(rule_id: str, columns: Sequence[str], parent: str, **options) -> Rule:
    """Build a referential integrity rule: the key must exist in the related table ``parent``. Null keys are invalid."""
    description = f"{', '.join(columns)} is not in {parent}"
    return Rule(
        rule_id, description, RuleKind.PARENT, parent, tuple(columns), **options
    )


def sql_rule(
    rule_id: str, description: str, query: str, within: Sequence[str] = (), **options
) -> Rule:
    """Build a rule that counts every row returned by the Spark SQL ``query`` as an invalid record.

    The query refers to the checked table as ``{table}`` and to related tables by similar placeholders, so literal
    braces must be doubled. If scores are grouped, it must return the grouping columns. ``within`` declares that the
    query returns those columns and derives each record only from table rows that share their values, which
    allows the rule to be scored one partition at a time.
    """
    return Rule(rule_id, description, RuleKind.QUERY, query, tuple(within), **options)


def load_or_seed_rules(
    table: Table, target: str, defaults: Sequence[Rule] = ()
) -> list[Rule]:
    """Load the active rules for ``target`` from the rule table.

    If the target has no stored rules, the table is first seeded with ``defaults``. After that the table is the
    source of truth, so data owners can add rules, disable them or change thresholds without a release.
    """
    seed_df = literal_table(
        table.spark, map(astuple, defaults), RULE_SCHEMA
    ).withColumn("target", F.lit(target))

    def read_rules() -> list:
        target_rules = table.read().filter(F.col("target") == target).drop("target")
        return collect_bounded(target_rules, MAX_RULES, f"rules for {target}")

    rows = read_rules() if table.exists() else []
    if not rows:
        table.append(seed_df.coalesce(1))
        rows = read_rules()
    parsed = (
        {
            **row.asDict(),
            "kind": RuleKind(row.kind),
            "columns": tuple(row.columns or ()),
        }
        for row in rows
    )
    return sorted(
        (Rule(**fields) for fields in parsed if fields["is_active"]),
        key=lambda rule: rule.rule_id,
    )


def score_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    group_by: Sequence[str] = (),
    related: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the counts, compliance and status (``pass``, ``warn`` or ``fail``) per active rule and group.

    Compliance is rounded to two decimals before grading unless ``strict`` is set. An empty table is fully
    compliant. All row-level rules share one scan, and every other rule reads only the columns it needs.
    """
    rules = [rule for rule in rules if rule.is_active]
    return grade_counts(count_violations(df, rules, group_by, related), rules, strict)


def count_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    group_by: Sequence[str] = (),
    related: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``total_records`` and ``invalid_records`` per group and ``rule_id``."""
    counts = [_row_rule_counts(df, rules, group_by)]
    for rule in rules:
        if rule.kind != RuleKind.ROW:
            invalid_df = _count_invalid_records(df, rule, group_by, related or {})
            counts.append(
                invalid_df.withColumns(
                    {"rule_id": F.lit(rule.rule_id), "total_records": F.lit(0)}
                )
            )
    grouped = union_all(counts).groupBy(*group_by, "rule_id")
    return grouped.agg(
        *(
            F.sum(column).alias(column)
            for column in ("total_records", "invalid_records")
        )
    )


def grade_counts(
    counts: DataFrame, rules: Sequence[Rule], strict: bool = False
) -> DataFrame:
    """Add ``criticality``, ``threshold_pct``, ``pct_compliance`` and ``dq_status`` to the per-rule counts."""
    threshold = map_values(
        "rule_id", {rule.rule_id: rule.threshold for rule in rules}
    ).cast("double")
    criticality = map_values(
        "rule_id", {rule.rule_id: rule.criticality for rule in rules}
    ).cast("string")
    valid_count = F.greatest(
        F.col("total_records") - F.col("invalid_records"), F.lit(0)
    )
    compliance = F.coalesce(
        rounded_percent(valid_count, "total_records"), F.lit(100)
    ).cast("decimal(5,2)")
    score = (
        F.coalesce(percent(valid_count, "total_records"), F.lit(100.0))
        if strict
        else compliance
    )
    status_cases = [
        (score >= threshold, "pass"),
        (score + WARNING_MARGIN >= threshold, "warn"),
    ]
    return counts.withColumns(
        {
            "criticality": criticality,
            "threshold_pct": threshold,
            "pct_compliance": compliance,
            "dq_status": case_when(status_cases, "fail"),
        }
    )


def _row_rule_counts(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Return the total and invalid row counts per group and rule. Only row-level rules count invalid rows here."""
    invalid_counts = [
        F.count_if(F.expr(rule.expression)) if rule.kind == RuleKind.ROW else F.lit(0)
        for rule in rules
    ]
    rule_ids = F.lit([rule.rule_id for rule in rules]).cast("array<string>")
    counts_by_rule = F.map_from_arrays(
        rule_ids, F.array(*invalid_counts).cast("array<bigint>")
    )
    counts = df.groupBy(*group_by).agg(
        *alias_columns(total_records=F.count("*"), _invalid=counts_by_rule)
    )
    return counts.select(
        *group_by,
        "total_records",
        F.explode("_invalid").alias("rule_id", "invalid_records"),
    )


def _count_invalid_records(
    df: DataFrame, rule: Rule, group_by: Sequence[str], related: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the grouping columns with partial ``invalid_records`` counts that sum to the rule's total."""
    if rule.kind == RuleKind.QUERY:
        invalid_df = df.sparkSession.sql(rule.expression, table=df, **related)
        weight = F.lit(1)
    else:
        key_counts = df.groupBy(*dict.fromkeys([*group_by, *rule.columns])).agg(
            F.count("*").alias("_rows")
        )
        if rule.kind == RuleKind.UNIQUE:
            invalid_df = key_counts.filter(F.col("_rows") > 1)
            weight = F.lit(1)
        else:
            parent_keys = related[rule.expression].select(*rule.columns).distinct()
            invalid_df = skew_join(key_counts, parent_keys, rule.columns, "left_anti")
            weight = F.col("_rows")
    return invalid_df.select(*group_by, weight.alias("invalid_records"))


def quality_verdict(scores: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the ``failed_rules`` count per group, with ``load_blocked`` set if any critical rule failed."""
    is_failed = F.col("dq_status") == "fail"
    is_blocked = F.count_if(is_failed & (F.col("criticality") == CRITICAL)) > 0
    return scores.groupBy(*group_by).agg(
        *alias_columns(failed_rules=F.count_if(is_failed), load_blocked=is_blocked)
    )


def flag_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], related: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Set ``dq_flag_ind`` to 1 on rows that violate an active rule, without dropping any rows.

    ``dq_config_id`` lists the violated rules and ``dq_control_msg`` describes them; both are null for a
    valid row. Query rules are skipped because they return their own records rather than rows of ``df``.
    """
    joined_df, checks = df, []
    for i, rule in enumerate(
        rule for rule in rules if rule.is_active and rule.kind != RuleKind.QUERY
    ):
        joined_df, condition = _prepare_violation_check(
            joined_df, df, rule, related or {}, marker=f"_found_{i}"
        )
        checks.append((rule, condition))
    rule_ids = F.concat_ws(
        ",", *(F.when(condition, rule.rule_id) for rule, condition in checks)
    )
    messages = F.concat_ws(
        "; ", *(F.when(condition, rule.description) for rule, condition in checks)
    )
    flags = {
        "dq_flag_ind": to_flag(rule_ids != "").cast("bigint"),
        "dq_config_id": empty_to_null(rule_ids),
        "dq_control_msg": empty_to_null(messages),
    }
    return joined_df.select(
        *(column for column in df.columns if column not in flags),
        *alias_columns(**flags),
    )


def _prepare_violation_check(
    joined_df: DataFrame,
    source_df: DataFrame,
    rule: Rule,
    related: Mapping[str, DataFrame],
    marker: str,
) -> tuple[DataFrame, Column]:
    """Join any lookup the rule needs onto ``joined_df`` and return the result with the violation condition."""
    if rule.kind == RuleKind.ROW:
        return joined_df, F.expr(rule.expression)
    if rule.kind == RuleKind.UNIQUE:
        duplicate_keys = (
            source_df.groupBy(*rule.columns)
            .agg(F.count("*").alias(marker))
            .filter(F.col(marker) > 1)
        )
        return skew_join(
            joined_df, duplicate_keys, rule.columns, nulls_match=True
        ), F.isnotnull(marker)
    parent_keys = (
        related[rule.expression]
        .select(*rule.columns)
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    return skew_join(joined_df, parent_keys, rule.columns), F.isnull(marker)
