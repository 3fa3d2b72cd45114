-- Every event ever staged, as the last file that staged it has it.
SELECT party_id, consent_transaction_id, company_id, id, consent_id, consent_type, approval_channel_id,
    consent_date, min(file_date) OVER event AS first_file_date, file_date AS last_file_date
FROM staged_consents
WINDOW event AS (PARTITION BY party_id, consent_transaction_id)
QUALIFY file_date = max(file_date) OVER event
