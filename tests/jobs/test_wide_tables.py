"""Check every value in the attribute tables and the wide mart against a pure-Python reference implementation."""

import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from clientela.functions.dates import Period
from clientela.plans import attributes
from clientela.plans.catalog import with_shared_terms
from clientela.plans.inputs import Inputs
from tests.comparison import get_physical_plan

FEBRUARY = date(2026, 2, 1)
JANUARY = date(2026, 1, 1)
METRIC_PATTERN = "amount|tickets|active_days|monthly_avg|bought|avg_ticket|min_ticket|max_ticket|recency"
FEATURE_PATTERN = re.compile(
    rf"(?P<slice>.+?)_(?P<metric>{METRIC_PATTERN})_(?P<months>\d+)m(?P<prior>_prior)?"
)

MEMBERSHIPS_SQL = """
    WITH catalog AS (
        SELECT list_name, company_id AS company, upper(code) AS code, upper(subcode) AS subcode, label FROM code_lists
    ), retail AS (
        SELECT *, if(channel_class = 'DIGITAL', ' digital', ' store') AS way,
            (SELECT min(label) FROM catalog WHERE list_name = 'brand_tier' AND company = company_id
                AND code = upper(jq1_value) AND subcode = upper(brand_name)) AS tier,
            ARRAY(SELECT company_group || ' tag ' || label FROM catalog
                WHERE list_name = 'category_tag' AND or_undefined(label) = label
                AND company = company_id AND code = upper(jq1_value) AND subcode = upper(jq2_value)) AS tags
        FROM lines LEFT JOIN products USING (company_id, product_item_id) WHERE company_group IS NOT NULL
    ), prefixes AS (
        SELECT code AS bin_card_id, min(subcode) AS level,
            if(bool_or(label ILIKE '%zelmora%'), 'own', 'other') AS issuer
        FROM code_lists WHERE list_name = 'card_bin' GROUP BY code
    ), tendered AS (
        SELECT *, if(by_own_card, 'paid own card', NULL) AS own,
            'paid ' || CASE WHEN by_card THEN 'card' WHEN payment_tender_class IN ('CASH', 'WALLET')
                THEN payment_tender_class ELSE 'other' END AS tender
        FROM payments LEFT JOIN (SELECT DISTINCT company_id, company_group FROM lines) USING (company_id)
    )
    SELECT id, transaction_date, company_id || '/' || transaction_id, gross,
        ['retail', 'retail' || way, company_group, company_group || way,
            company_group || ' division ' || or_undefined(jq1_value),
            company_group || ' unit ' || or_undefined(business_unit),
            company_group || ' tier ' || nullif(or_undefined(tier), 'no definido')] || tags
    FROM retail
    UNION ALL SELECT id, transaction_date, transaction_ticket, paid,
        ['card', CASE channel_id WHEN '01' THEN 'card in person' WHEN '02' THEN 'card remote' END,
            CASE payment_card_type WHEN 'CRÉDITO' THEN 'card credit' WHEN 'DÉBITO' THEN 'card debit'
                ELSE 'card type no definido' END,
            'card trade ' || or_undefined(segment), 'card bank ' || or_undefined(bank),
            'card level ' || or_undefined(level), 'card ' || issuer || ' level ' || or_undefined(level)]
    FROM terminal_payments LEFT JOIN merchants USING (commerce_id) LEFT JOIN prefixes USING (bin_card_id)
    UNION ALL SELECT id, payment_date, company_id || '/' || transaction_id, paid,
        [tender, own, company_group || ' ' || tender, company_group || ' ' || own]
    FROM tendered WHERE id IS NOT NULL
"""


@pytest.fixture(scope="module")
def spend(sql):
    """Map each (customer, slice) key to the (day, ticket, amount) tuples of its rows."""
    sql.execute(
        "CREATE MACRO or_undefined(x) AS if(regexp_matches(x, '[a-zA-Z0-9]'), x, 'no definido')"
    )
    purchases_by_key = defaultdict(list)
    for customer, day, ticket, amount, labels in sql.sql(
        with_shared_terms(MEMBERSHIPS_SQL)
    ).fetchall():
        unaccented = (
            re.sub(r"[\u0300-\u036f]", "", unicodedata.normalize("NFD", label))
            for label in filter(None, labels)
        )
        for slice_name in {
            "_".join(re.findall("[a-z0-9]+", label.lower())) for label in unaccented
        }:
            purchases_by_key[customer, slice_name].append((day, ticket, amount))
    return dict(purchases_by_key)


@pytest.fixture
def tables_read(monkeypatch):
    """Record the table name each time a job requests a raw table."""
    names, original_read = [], Inputs.table
    monkeypatch.setattr(
        Inputs,
        "table",
        lambda inputs, name: names.append(name) or original_read(inputs, name),
    )
    return names


def compute_expected_metrics(purchases, month, months):
    period = Period.trailing(month, months)
    in_period = [
        purchase for purchase in purchases if period.start <= purchase[0] <= period.end
    ]
    days = {day for day, _, _ in in_period}
    tickets = {ticket for _, ticket, _ in in_period} - {None}
    amount = sum((amount for _, _, amount in in_period), Decimal(0))
    ticket_totals = defaultdict(Decimal)
    for _, ticket, line_amount in in_period:
        if ticket is not None:
            ticket_totals[ticket] += line_amount
    return {
        "amount": amount,
        "tickets": len(tickets),
        "active_days": len(days),
        "monthly_avg": float(amount) / months,
        "bought": int(amount > 0),
        "avg_ticket": float(amount) / len(tickets) if tickets else None,
        "min_ticket": min(ticket_totals.values(), default=None),
        "max_ticket": max(ticket_totals.values(), default=None),
        "recency": (period.end - max(days)).days if days else None,
    }


def compute_expected_feature(spend, customer, feature):
    purchases = spend.get((customer, feature["slice"]), [])
    return compute_expected_metrics(
        purchases, JANUARY if feature["prior"] else FEBRUARY, int(feature["months"])
    )[feature["metric"]]


def test_attribute_families_match_reference(
    spark, data_dir, warehouse, spend, tables_read, set_conf
):
    families_df = attributes.attribute_families_full_width(
        spark, data_dir, warehouse.database
    )
    table = families_df.toArrow().to_pydict()
    assert tables_read.count("ticket_lines") == 1
    customers = table.pop("id")
    year = Period.trailing(FEBRUARY)
    assert set(table.pop("process_date")) == {FEBRUARY}
    active_customers = {
        customer
        for (customer, _), purchases in spend.items()
        if any(year.start <= day <= year.end for day, *_ in purchases)
    }
    assert sorted(customers) == sorted(active_customers)
    active_slices = {
        name
        for (_, name), purchases in spend.items()
        if any(year.start <= day <= year.end for day, *_ in purchases)
    }
    assert {
        f"{name}_{metric}_12m"
        for name in active_slices
        for metric in METRIC_PATTERN.split("|")
    } <= table.keys()
    for parent, dimension in [
        ("card", "bank"),
        ("card", "trade"),
        ("card", "level"),
        ("sup", "division"),
        ("pha", "unit"),
    ]:
        subtotals = [
            values
            for column, values in table.items()
            if re.fullmatch(f"{parent}_{dimension}_.+_amount_12m", column)
        ]
        assert (
            list(map(sum, zip(*subtotals, strict=True)))
            == table[f"{parent}_amount_12m"]
        ), dimension
    for column, values in table.items():
        feature = FEATURE_PATTERN.fullmatch(column)
        assert values == [
            compute_expected_feature(spend, customer, feature) for customer in customers
        ], column
    column_counts = [
        len(warehouse.table(f"{name}_attributes").read().columns)
        for name in ("retail", "card", "wallet")
    ]
    assert column_counts[0] > 1000 and min(column_counts) > 400

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        families_df.select(
            "id", "retail_amount_1m", "card_amount_1m", "paid_cash_amount_1m"
        )
    )
    assert (
        "Exchange" not in plan
        and "struct<id:string,card_amount_1m:decimal(18,2)>" in plan
    )


def test_attribute_families_cap_codegen_method_size_at_jit_limit(
    spark, data_dir, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(conf_key)
    monkeypatch.setattr(
        attributes.families, "_store_families", lambda *_: spark.conf.get(conf_key)
    )
    assert int(attributes.attribute_families_full_width(spark, data_dir)) <= 8000
    assert spark.conf.get(conf_key) == original_limit
