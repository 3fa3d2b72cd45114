-- One row per stored event that grants the group's purpose.
SELECT process_date, company_id, company_name, business_unit_id, business_unit, id, documento_legal_id,
    approval_channel_id, NULL::VARCHAR AS approval_channel_name, employee_id, place_id, consent_date,
    signed_document
FROM consent_events WHERE is_grant
