"""PII protection: field-level encryption and pseudonymized exports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators.joins import skew_join
from clientela.sources.control import literal_table

KEY_BYTES = 32

# Fallback for people with no surrogate key.
DEFAULT_SURROGATE = "0"


class FieldCipher:
    """AES-256-GCM encryption with a separate key per field, so that access can be granted per field.

    Keys are passed to tasks as scalar subquery results rather than literals, which keeps them out of
    query plans, and therefore out of event logs and error messages.
    """

    def __init__(self, spark: SparkSession, keys: Mapping[str, bytes]) -> None:
        if any(len(key) != KEY_BYTES for key in keys.values()):
            raise ValueError(f"every key must have {KEY_BYTES} bytes")
        if len(set(keys.values())) < len(keys):
            raise ValueError("every field needs a key of its own")
        self.fields = tuple(keys)
        self._keys = literal_table(
            spark, [keys.values()], ", ".join(f"{field} binary" for field in keys)
        )

    def encrypt(self, df: DataFrame, aad: Column) -> DataFrame:
        """Replace each field with its ciphertext ``<field>_enc``, using ``aad`` as additional authenticated data.

        Every value gets a random nonce, so equal plaintexts produce different ciphertexts. Nulls stay null.
        """
        encrypted_cols = {
            f"{field}_enc": F.aes_encrypt(
                field, self._key(field), F.lit("GCM"), aad=aad
            )
            for field in self.fields
        }
        return df.withColumns(encrypted_cols).drop(*self.fields)

    def decrypt(self, df: DataFrame, aad: Column) -> DataFrame:
        """Add each decrypted field as a string. A wrong key, wrong ``aad`` or tampered ciphertext fails the job."""
        decrypted_cols = {
            field: F.aes_decrypt(
                f"{field}_enc", self._key(field), F.lit("GCM"), aad=aad
            ).cast("string")
            for field in self.fields
        }
        return df.withColumns(decrypted_cols)

    def refuses(self, field: str, aad: Column) -> Column:
        """Return whether decrypting the field with ``aad`` fails, or null if the ciphertext is null."""
        decrypted = F.try_aes_decrypt(
            f"{field}_enc", self._key(field), F.lit("GCM"), aad=aad
        )
        return F.when(F.isnotnull(f"{field}_enc"), decrypted.isNull())

    def _key(self, field: str) -> Column:
        return self._keys.select(field).scalar()


class EmptyPeriodError(ValueError):
    """Raised when a period has no rows, since an empty export would wipe out the downstream copy."""


def pseudonymize(
    df: DataFrame, surrogates_df: DataFrame, key: str, surrogate_col: str
) -> DataFrame:
    """Replace ``key`` with its surrogate key as the first column, and cast all columns to strings.

    ``surrogates_df`` must have one row per key. Rows without a surrogate all get ``0`` and are not merged.
    """
    string_cols = [
        _to_plain_string(name, dtype).alias(name)
        for name, dtype in df.dtypes
        if name != key
    ]
    joined_df = skew_join(df, surrogates_df.select(key, surrogate_col), [key])
    return joined_df.select(
        F.coalesce(F.col(surrogate_col).cast("string"), F.lit(DEFAULT_SURROGATE)).alias(
            surrogate_col
        ),
        *string_cols,
    )


def _to_plain_string(name: str, dtype: str) -> Column:
    """Cast a column to string, avoiding scientific notation for floats with a magnitude from 1e-9 to 1e19."""
    as_string = F.col(name).cast("string")
    if dtype not in ("double", "float"):
        return as_string
    fixed_point = F.format_string(
        "%.18f", as_string.try_cast("decimal(38,18)").cast("double")
    )
    trimmed = F.regexp_replace(fixed_point, r"(?<=[0-9])0+\z", "")
    return F.when(
        as_string.contains("E") & F.abs(name).between(1e-9, 1e19), trimmed
    ).otherwise(as_string)


def export_period(df: DataFrame, root: str, period: date) -> str:
    """Overwrite the period's Parquet directory under ``root`` and return its path.

    Raises ``EmptyPeriodError`` if ``df`` is empty.
    """
    if df.isEmpty():
        raise EmptyPeriodError(f"there are no rows to export for {period}")
    output_path = f"{root}/{period:%Y%m%d}"
    df.write.parquet(output_path, mode="overwrite")
    return output_path
