"""Strict parsers for numbers, dates and timestamps stored as strings.

Spark's built-in casts are lenient: they parse ``2026`` as 1 January and ``1e3`` as 1000. Source systems
emit such values by mistake, so each parser validates the format first and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column
from clientela.functions.numbers import MONEY_TYPE

NUMBER_PATTERN = r"\A *-?[0-9]{1,9}(?:\.[0-9]{1,2})? *\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"
_DAY_FIRST_TIMESTAMP_PATTERN = rf"\A[0-9][0-9]/[0-9][0-9]/{_YEAR_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_AMOUNT_LIMIT = 1e9

_INTEGER_PATTERN = r"\A *[-+]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *\z"
_PATTERNS_BY_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint", "long"), _INTEGER_PATTERN),
    **dict.fromkeys(("float", "double", "decimal"), _DECIMAL_PATTERN),
    "date": _ISO_DATE_PATTERN,
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_number(text: ColumnOrName) -> Column:
    """Parse a decimal with up to nine integer digits and two decimal places, allowing a minus sign and outer spaces."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def parse_amount(value: ColumnOrName) -> Column:
    """Round a floating-point amount half up to cents; null unless it is finite and its magnitude is below a billion."""
    value = as_column(value)
    return F.when(F.abs(value) < _AMOUNT_LIMIT, value.try_cast(MONEY_TYPE))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date; null if the format or the date is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm:ss`` string as a ``timestamp_ntz``, independent of the session time zone."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_timestamp = F.concat(iso_date, text.substr(11, 9))
    return F.when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN),
        iso_timestamp.try_cast("timestamp_ntz"),
    )


def parse_as_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the Spark type ``data_type``, or return null. Numbers must be finite and in decimal notation."""
    text = as_column(text)
    pattern = _PATTERNS_BY_TYPE.get(data_type.partition("(")[0])
    value = text.try_cast(data_type)
    if data_type in ("float", "double"):
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(text.rlike(pattern), value) if pattern else value


def parse_json_field(document: ColumnOrName, field: str) -> Column:
    """Extract a top-level JSON field as a string; null if it is missing or the document is not exactly one object."""
    # Spark ignores anything after the first JSON value. Adding a sentinel in an array forces it to parse the whole input.
    sentinel = F.concat(F.lit('{"_digest": "'), F.md5(document), F.lit('"}'))
    json_array = F.concat(F.lit("["), document, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(
        json_array,
        f"array<struct<`{field}`: string, _digest: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        F.get(parsed, 1)["_digest"] == F.md5(document), F.get(parsed, 0)[field]
    )
