"""The raw tables and their declared schemas.

A table is a Parquet file or directory named ``<table>.parquet`` in the data directory. Explicit schemas avoid
reading footers for schema inference, and keep codes such as ``000`` as strings when they are partition values.
"""

from pyspark.sql import DataFrame, SparkSession

# By default a file stream skips files more than a week older than its newest file, which would drop late arrivals.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "consent_feed": """
        file_date date, process_date string, company_id string, company_name string, business_unit_id string,
        business_unit string, consent_transaction_id string, party_id string, consent_id string,
        documento_legal_id string, approval_channel_id string, approval_channel_name string,
        employee_id string, place_id string, consent_type string, consent_date string,
        consent_date_time string, signed_document string, record_source string, load_date string,
        creation_user string""",
    "party_identity": """
        party_id string, company_id string, id string, doc_type string, party_type_id string,
        process_date date, load_date timestamp_ntz""",
    "ticket_lines": """
        transaction_id string, company_id string, id string, transaction_date date,
        transaction_datetime string, process_date date, transaction_type string, channel string,
        business_unit string, place_id string, product_item_seq string, product_item_id string,
        product_item_quantity string, product_item_gross_amount string, product_item_dsct_amount string,
        product_item_amount string, product_item_profit string, campaign_id string, campaign_desc string""",
    "ticket_payments": """
        payment_id string, transaction_id string, company_id string, id string, payment_date date,
        process_date date, payment_amount double, payment_tender_class string, bin_card_id string""",
    "terminal_snapshots": """
        snapshot_date date, transaction_date date, transaction_hour string, transaction_ticket string,
        id string, commerce_id string, business_description string, transaction_type string,
        channel_id string, product_item_gross_amount double, payment_bank string, payment_card_type string,
        bin_card_id string""",
    "product_snapshots": """
        product_item_id string, company_id string, process_date date, product_name string, brand_name string,
        jq1_value string, jq2_value string, jq3_value string, unit_price double""",
    "place_snapshots": """
        place_id string, company_id string, process_date date, place_name string, segment string,
        status string, region string, district string, mall string""",
    "person_snapshots": """
        id string, process_date date, gender string, age bigint, birth_cohort string, marital_status string,
        children bigint, income_level string, region string, district string, interest_segment string,
        is_valid boolean, sandbox_id string""",
    "contact_points": """
        id string, company_id string, process_date date, hash_email binary, cell_phone binary,
        contact_email_update_date timestamp_ntz, full_name string, address string,
        flag_information_authorized boolean, flag_group_authorized boolean""",
    "customer_links": """
        person_1 string, person_2 string, relation_type string, intensity string, last_seen date""",
    "contract_reports": """
        contract_id string, report_date date, doc_type string, id string, contract_kind string,
        provider string, product_type string, start_date date, end_date date, status string, amount double,
        claims bigint, education_raw string""",
    "browsing_events": """
        event_id bigint, session_id bigint, id string, company_id string, event_time timestamp_ntz,
        process_date date, action string, category string, device string, identified_by string""",
    "income_declarations": """
        declaration_id bigint, id string, declared_date date, monthly_income double, source string""",
    "code_lists": "list_name string, company_id string, code string, subcode string, label string",
}


def parse_column_names(schema: str) -> tuple[str, ...]:
    """Extract the column names from a DDL schema string. Parameterized types are not supported."""
    return tuple(field.split()[0] for field in schema.split(","))


# The fields of the bank's daily consent file, in order. The archive adds ``file_date`` from the file name.
CONSENT_FIELDS = parse_column_names(SCHEMAS["consent_feed"])[1:]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table with the schema inferred from its files, for checks and profiling that must not assume one."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, landing: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive anywhere under ``landing``, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return reader.parquet(landing, recursiveFileLookup=True)
