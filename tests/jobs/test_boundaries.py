"""Boundary-condition tests for jobs, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime

from clientela.business import DIGITAL, IN_STORE
from clientela.plans import attributes, audiences, reports
from clientela.plans.predictions.propensity import purchase_scores
from tests.comparison import rows

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
parse_date = date.fromisoformat


def make_ticket_line(day, amount="10", ticket="T1", who="ann", company="010", **fields):
    sale = {
        "id": who,
        "company_id": company,
        "transaction_id": ticket,
        "transaction_type": "VENTA",
    }
    amounts = {
        "product_item_gross_amount": amount,
        "product_item_amount": amount,
        "product_item_quantity": amount,
    }
    return {
        **sale,
        **amounts,
        "transaction_date": parse_date(day),
        "product_item_id": "P1",
        **fields,
    }


def make_product(company="010", **fields):
    return {
        "company_id": company,
        "product_item_id": "P1",
        "process_date": FEBRUARY,
        **fields,
    }


def make_contract(
    amount, kind="consumo", status="vigente", provider="ZELMORA", who="ann", **fields
):
    report = {
        "id": who,
        "report_date": JANUARY,
        "contract_kind": "credit",
        "provider": provider,
    }
    return {
        **report,
        "product_type": kind,
        "status": status,
        "amount": amount,
        **fields,
    }


def make_card_transaction(day, amount, **fields):
    dates = {"snapshot_date": parse_date(day), "transaction_date": parse_date(day)}
    return {"id": "ann", **dates, "product_item_gross_amount": amount, **fields}


def make_person(who, **fields):
    return {"id": who, "process_date": FEBRUARY, "is_valid": True, **fields}


def make_contactable_customers(*ids, withdrawn=(), unauthorized=()):
    """Build identity, consent grant and email rows for each customer, plus a later rejection for ``withdrawn`` IDs."""
    consents = [(id_, 1, "otorgado") for id_ in ids] + [
        (id_, 2, "rechazado") for id_ in withdrawn
    ]
    event = {
        "file_date": parse_date("2026-03-02"),
        "company_id": "000",
        "consent_id": "CP_2",
    }
    contact = {
        "process_date": FEBRUARY,
        "hash_email": b"x",
        "flag_information_authorized": True,
    }
    return {
        "party_identity": [
            {"party_id": id_, "company_id": "000", "id": id_} for id_ in ids
        ],
        "consent_feed": [
            dict(
                event,
                party_id=id_,
                consent_transaction_id=status,
                consent_type=status,
                consent_date=f"2026-03-0{day}",
            )
            for id_, day, status in consents
        ],
        "contact_points": [
            {**contact, "id": id_, "flag_group_authorized": id_ not in unauthorized}
            for id_ in ids
        ],
    }


def test_campaign_audience(spark, tables):
    purchase_dates = {
        "early": "2025-02-28",
        "first": "2025-03-01",
        "last": "2025-12-31",
        "active": "2026-01-01",
    }
    purchase_dates |= dict.fromkeys(("withdrew", "silent", "back"), "2025-06-01")
    lines = [
        *(make_ticket_line(day, who=id_) for id_, day in purchase_dates.items()),
        make_ticket_line("2026-03-10", who="back"),
    ]
    input_dir = tables(
        ticket_lines=lines,
        **make_contactable_customers(
            *purchase_dates, withdrawn=["withdrew"], unauthorized=["silent"]
        ),
    )
    assert rows(audiences.campaign_audience(spark, input_dir), "id") == [
        ("first",),
        ("last",),
    ]


def test_attribute_history_counts_multi_month_ticket_once(spark, tables):
    lines = [
        make_ticket_line("2024-01-31"),
        make_ticket_line("2024-03-01", "5", channel="ONLINE"),
        make_ticket_line("2024-03-02", "N/D", ticket=None),
    ]
    history_df = attributes.attribute_history_load(spark, tables(ticket_lines=lines))
    actual = rows(
        history_df,
        "process_date",
        "digital_amount_1m",
        "amount_3m",
        "tickets_1m",
        "tickets_3m",
        "recency_days",
    )
    assert [row[1:] for row in actual[:4]] == [
        (0, 10, 1, 1, 0),
        (0, 10, 0, 1, 29),
        (5, 15, 1, 1, 29),
        (0, 5, 0, 1, 59),
    ]
    assert (len(actual), actual[-1][0]) == (14, parse_date("2025-02-01"))


def test_coupon_lifecycle(spark, tables):
    prior_dates = {
        "same": "2026-02-01",
        "two": "2025-11-30",
        "three": "2025-10-31",
        "twelve": "2025-01-01",
    }
    prior_dates["thirteen"] = "2024-12-31"
    lines = [
        make_ticket_line(day, who=id_, company="048")
        for id_, day in prior_dates.items()
    ]
    lines += [
        make_ticket_line(
            "2026-02-09", who=id_, company="025", campaign_id="C", campaign_desc=" Two "
        )
        for id_ in prior_dates
    ]
    input_dir = tables(
        ticket_lines=lines,
        product_snapshots=[
            make_product("025", jq3_value="Soap"),
            make_product("048", jq3_value="SOAP", jq1_value="Other"),
        ],
        code_lists=[
            {"list_name": "coupon_label", "code": "two", "label": label}
            for label in ("B", "A", None)
        ],
    )
    assert rows(reports.coupon_lifecycle_sales(spark, input_dir)) == [
        (
            FEBRUARY,
            "NO DEFINIDO",
            "SOAP",
            "A",
            flag,
            customer_count,
            10 * customer_count,
        )
        for flag, customer_count in (("NUEVO", 1), ("OTRO", 2), ("REENGANCHE", 2))
    ]


def test_digital_attributes(spark, tables):
    visit = {
        "id": "ann",
        "company_id": "010",
        "session_id": 1,
        "event_time": datetime(2026, 1, 31, 23, 59),
    }
    events = [
        {**visit, "device": " Mobile ", "action": "LOGIN"},
        {**visit, "id": None, "action": "login"},
    ]
    result_df = attributes.digital_attribute_load(
        spark,
        tables(browsing_events=events, ticket_lines=[make_ticket_line("2026-02-01")]),
    )
    assert rows(
        result_df,
        "process_date",
        "visited",
        "logged_in",
        "sessions",
        "device_mobile",
        "bought_store",
    ) == [
        (JANUARY, 1, 0, 1, 1, 0),
        (FEBRUARY, 0, 0, 0, 0, 1),
    ]


def test_consent_withdrawal_removes_customer_from_contact_list_without_training(
    spark, tables, warehouse, frame
):
    schema = (
        "id string, division string, score double, score_date date, horizon_days int"
    )
    scores = [
        (id_, "TOYS", score, parse_date("2026-02-28"), 30)
        for id_, score in (("ann", 0.61), ("bob", 0.71), ("cy", 0.7))
    ]
    purchase_scores(warehouse).append(frame(scores, schema))
    cart_event = {"company_id": "024", "action": "add_to_cart", "category": " toys"}
    events = [
        {**cart_event, "id": id_, "event_time": datetime(2026, 2, day)}
        for id_, day in (("ann", 22), ("cy", 21))
    ]

    def build_contact_list(withdrawn=(), **job_kwargs):
        input_dir = tables(
            browsing_events=events,
            **make_contactable_customers("ann", "bob", "cy", withdrawn=withdrawn),
        )
        audiences.scored_audience(spark, input_dir, warehouse.database, **job_kwargs)
        return rows(warehouse.table("contact_list").read(), "id", "audience")

    assert build_contact_list() == [("ann", "DOUBLE_SIGNAL"), ("bob", "HIGH_SCORE")]
    assert build_contact_list(
        withdrawn=["ann"], audiences={"LATELY": "carted_2w = 1"}
    ) == [("cy", "LATELY")]
    assert build_contact_list(withdrawn=["ann", "bob"]) == []
