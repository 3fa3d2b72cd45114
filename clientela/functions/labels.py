"""Column expressions for normalizing, mapping and bucketing labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.business import UNDEFINED
from clientela.functions import ColumnOrName, as_column


def case_when(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    if not cases:
        return F.lit(default)
    result = F.when(*cases[0])
    for condition, value in cases[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def clean_label(
    text: ColumnOrName,
    null_values: Sequence[str] = ("", "-"),
    default: str | None = UNDEFINED,
) -> Column:
    """Trim and uppercase a label, replacing null and any of ``null_values`` with ``default``."""
    label = F.upper(F.trim(text))
    return F.when(~label.isin(*null_values), label).otherwise(default)


def upper_or_undefined(text: ColumnOrName) -> Column:
    """Uppercase a label without trimming it, replacing null with ``UNDEFINED``."""
    return F.coalesce(F.upper(text), F.lit(UNDEFINED))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize free text for matching: uppercase, trim and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.upper(text)), " +", " ")


def slugify(text: ColumnOrName) -> Column:
    """Convert a label to a slug for column names, such as ``tecnologia``; null if no letters or digits remain."""
    unaccented = F.translate(F.lower(text), "áéíóúüñ", "aeiouun")
    return empty_to_null(
        F.btrim(F.regexp_replace(unaccented, "[^a-z0-9]+", "_"), F.lit("_"))
    )


def map_values(
    code: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up each code in ``mapping``; unmapped and null codes become ``default``."""
    code = as_column(code)
    return case_when([(code == key, value) for key, value in mapping.items()], default)


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[float, str], default: str | None = None
) -> Column:
    """Return the label of the highest lower bound <= ``value``, or ``default`` if it is null or below all bounds."""
    value = as_column(value)
    sorted_buckets = sorted(lower_bounds.items(), reverse=True)
    return case_when(
        [(value >= bound, label) for bound, label in sorted_buckets], default
    )
