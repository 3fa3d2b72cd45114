-- The same events as the batch load, each with the date of its file.
SELECT company_id, consent_date, party_id, consent_transaction_id, id, consent_id, consent_type,
    approval_channel_id, signed_document, file_date
FROM consent_events
