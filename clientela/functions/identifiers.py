"""Identifiers derived from a person's identity document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName

# The document type and number are zero-padded to these widths before hashing.
DOCUMENT_TYPE_WIDTH = 2
DOCUMENT_NUMBER_WIDTH = 15


def person_hash(document_type: ColumnOrName, document_number: ColumnOrName) -> Column:
    """Return the uppercase hex SHA-256 of the padded type and number, a join key that replaces the raw document.

    The hash is null if either part is null, empty or too long, since truncation would make different people collide.
    """
    padded_parts = [
        F.when(F.length(part).between(1, width), F.lpad(part, width, "0"))
        for part, width in (
            (document_type, DOCUMENT_TYPE_WIDTH),
            (document_number, DOCUMENT_NUMBER_WIDTH),
        )
    ]
    return F.upper(F.sha2(F.concat(*padded_parts), 256))
