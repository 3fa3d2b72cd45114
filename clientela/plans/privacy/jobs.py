"""Jobs that process or export personal data without exposing PII."""

import logging
import secrets
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.identifiers import person_hash
from clientela.functions.numbers import holds, total
from clientela.operators.integrity import match_coverage
from clientela.operators.joins import skew_join
from clientela.operators.privacy import (
    KEY_BYTES,
    FieldCipher,
    export_period,
    pseudonymize,
)
from clientela.operators.rows import (
    AUDIT_COLUMNS,
    keep_latest,
    latest_snapshot,
    with_audit_columns,
)
from clientela.plans.inputs import Inputs
from clientela.sources.control import literal_table
from clientela.sources.tables import read_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea, make_unique_path

log = logging.getLogger(__name__)

PII_FIELDS = ("id", "full_name", "address")

# Target percentage of people in the credit reports who have a match in the identity map.
COVERAGE_TARGET_PCT = 85
NO_EDUCATION_GROUP = "Sin categoria"


def contact_encryption(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    keys: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Encrypt and store each contact's id, name and address, then return them decrypted as for an authorized reader.

    ``keys`` holds a 32-byte key for each of the three fields. It may be omitted only in a trial run (no ``database``),
    which uses random ephemeral keys. Each ciphertext is bound to its row's company: ``tamper_detected``
    confirms that decryption would fail if the value were copied to another company.
    """
    if keys is None:
        if database:
            raise ValueError("a table that is kept needs keys that are kept: pass keys")
        keys = {field: secrets.token_bytes(KEY_BYTES) for field in PII_FIELDS}
    cipher = FieldCipher(spark, {field: keys[field] for field in PII_FIELDS})
    company = F.coalesce("company_id", F.lit(""))
    contacts = read_table(spark, data_dir, "contact_points").select(
        "company_id", "process_date", *PII_FIELDS
    )
    encrypted = Warehouse.open(spark, database).publish(
        "encrypted_contacts", cipher.encrypt(contacts, company)
    )
    tampered_company = F.concat(company, F.lit("*"))
    return cipher.decrypt(encrypted, company).withColumn(
        "tamper_detected", cipher.refuses("id", tampered_company)
    )


def pseudonymized_export(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    export_dir: str | None = None,
) -> DataFrame:
    """Export a month of customer attributes as strings, keyed by surrogate id, and return the exported rows."""
    inputs = Inputs(spark, data_dir)
    attributes = (
        inputs.lines(Period.trailing(month, 1))
        .groupBy("id")
        .agg(
            F.lit(month).alias("process_date"),
            total("gross").alias("amount_1m"),
            F.count_distinct("ticket").alias("tickets_1m"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
    )
    surrogate_ids = latest_snapshot(inputs.table("person_snapshots")).select(
        "id", *alias_columns(id_sandbox="sandbox_id")
    )
    export_df = pseudonymize(attributes, surrogate_ids.distinct(), "id", "id_sandbox")
    output_path = export_period(
        export_df, export_dir or make_unique_path(spark, "export"), month
    )
    return spark.read.schema(export_df.schema).parquet(output_path)


def education_attribute_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Derive each matched person's education group from the credit reports, keyed only by a document hash.

    The match rate between the credit reports and the identity map is appended to ``education_coverage``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    education_lookup = inputs.code_list("education").groupBy(
        F.col("code").alias("education_raw")
    )
    education_lookup = education_lookup.agg(F.min("label").alias("education"))
    with StagingArea(spark) as staging:
        people = staging.keep(_get_reported_people(inputs))
        _report_coverage(people, warehouse)
        education = skew_join(
            people.filter("known"), education_lookup, ["education_raw"]
        ).fillna(NO_EDUCATION_GROUP, "education")
        attribute = with_audit_columns(
            education.select("person_hash", "education", "report_date"),
            "contract_reports",
        )
        return warehouse.publish("education_attribute", attribute).drop(*AUDIT_COLUMNS)


def _get_reported_people(inputs: Inputs) -> DataFrame:
    """Return the latest declared education per person hash, with ``known`` set if the identity map has the document."""

    def read_hashed(table_name: str, *columns: str) -> DataFrame:
        df = inputs.table(table_name).select(
            person_hash("doc_type", "id").alias("person_hash"), *columns
        )
        return df.dropna(subset=["person_hash"])

    order_cols = ["report_date", "education_raw"]
    reports = keep_latest(
        read_hashed("contract_reports", *order_cols), ["person_hash"], order_cols
    )
    identities = (
        read_hashed("party_identity").distinct().withColumn("known", F.lit(True))
    )
    return reports.join(identities, "person_hash", "left")


def _report_coverage(people: DataFrame, warehouse: Warehouse) -> None:
    """Record the identity match rate, and log a warning if it is below the target."""
    coverage = match_coverage(people, ["person_hash"], holds("known"))
    coverage = coverage.withColumn(
        "on_target", holds(F.col("match_pct") >= COVERAGE_TARGET_PCT)
    )
    result = coverage.first()
    level = logging.INFO if result.on_target else logging.WARNING
    log.log(
        level,
        "identity coverage is %.1f%%; the target is %d%%",
        result.match_pct or 0,
        COVERAGE_TARGET_PCT,
    )
    record = literal_table(warehouse.spark, [result], coverage.schema)
    warehouse.table("education_coverage").append(
        with_audit_columns(record, "contract_reports")
    )
