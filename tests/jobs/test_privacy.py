from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clientela.operators.privacy import (
    EmptyPeriodError,
    FieldCipher,
    export_period,
    pseudonymize,
)
from clientela.plans.privacy import contact_encryption, education_attribute_load
from tests.comparison import assert_same_rows, get_physical_plan, rows

# Dummy encryption keys, for tests only.
KEYS = {"id": b"i" * 32, "full_name": b"n" * 32, "address": b"a" * 32}


def test_contacts_are_stored_only_as_ciphertext_and_round_trip(
    spark, data_dir, sql, warehouse
):
    result_df = contact_encryption(spark, data_dir, warehouse.database, KEYS)
    contacts = result_df.collect()
    plaintext_columns = ("company_id", "process_date", *KEYS)
    expected = sql.sql(
        f"SELECT {', '.join(plaintext_columns)} FROM contact_points"
    ).fetchall()
    assert_same_rows(
        ([row[column] for column in plaintext_columns] for row in contacts), expected
    )

    assert all(
        row.tamper_detected is (None if row.id is None else True) for row in contacts
    )
    ciphertexts = [bytes(row.id_enc) for row in contacts if row.id is not None]
    assert len(set(ciphertexts)) == len(ciphertexts)
    assert not set(KEYS) & set(warehouse.table("encrypted_contacts").read().columns)
    plan = get_physical_plan(result_df).lower()
    assert not any(key.hex() in plan or key.decode() in plan for key in KEYS.values())


def test_persistent_table_requires_explicit_keys(spark, data_dir):
    with pytest.raises(ValueError, match="pass keys"):
        contact_encryption(spark, data_dir, "kept")


def test_decryption_fails_with_wrong_key(spark, frame):
    encrypted_df = FieldCipher(spark, {"id": KEYS["id"]}).encrypt(
        frame([("7",)], "id string"), F.lit("")
    )
    with pytest.raises(PySparkException, match="AES"):
        FieldCipher(spark, {"id": KEYS["address"]}).decrypt(
            encrypted_df, F.lit("")
        ).collect()


@pytest.mark.parametrize(
    "keys", [{"id": b"short"}, {"id": KEYS["id"], "address": KEYS["id"]}]
)
def test_weak_or_reused_keys_are_rejected(spark, keys):
    with pytest.raises(ValueError, match="every"):
        FieldCipher(spark, keys)


def test_pseudonymize_casts_to_string_and_drops_id(frame):
    amounts_df = frame(
        [("a", 12345678.9), ("b", 0.0001), ("c", 2e10), ("d", None)],
        "id string, amount double",
    )
    export_df = pseudonymize(
        amounts_df,
        frame([("a", "S1"), ("b", None)], "id string, alias string"),
        "id",
        "alias",
    )
    assert export_df.dtypes == [("alias", "string"), ("amount", "string")]
    assert rows(export_df) == [
        ("0", None),
        ("0", "0.0001"),
        ("0", "20000000000.0"),
        ("S1", "12345678.9"),
    ]


def test_export_overwrites_period_but_rejects_empty_input(spark, tmp_path):
    month = date(2026, 2, 1)
    export_period(spark.range(5), str(tmp_path), month)
    output_dir = export_period(spark.range(2), str(tmp_path), month)
    with pytest.raises(EmptyPeriodError):
        export_period(spark.range(0), str(tmp_path), month)
    assert spark.read.parquet(output_dir).count() == 2


def test_education_load_drops_id_document_columns_and_records_coverage(
    spark, data_dir, warehouse
):
    published_count = education_attribute_load(
        spark, data_dir, warehouse.database
    ).count()
    assert not {"id", "doc_type"} & set(
        warehouse.table("education_attribute").read().columns
    )
    coverage = warehouse.table("education_coverage").read().first()
    assert coverage.matched_keys == published_count < coverage["keys"]
    assert coverage.on_target == (coverage.match_pct >= 85)
