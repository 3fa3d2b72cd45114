-- Each partition holds the staged events of the last file that has any for it.
SELECT process_date, company_id, company_name, business_unit_id, business_unit,
    consent_transaction_id AS conset_transaction_id, party_id AS customer_id, id, consent_id AS conset_id,
    documento_legal_id, approval_channel_id, employee_id, place_id, consent_type, consent_date, signed_document
FROM consent_events
