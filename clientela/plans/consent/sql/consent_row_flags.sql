-- Each event with the rules that it breaks.
WITH checked AS (
    SELECT *, id IS NULL AS no_id,
        count(*) OVER (PARTITION BY company_id, consent_date, consent_transaction_id) > 1 AS shared_number
    FROM consent_events
)
SELECT company_id, consent_date, party_id, consent_transaction_id, id,
    (no_id OR shared_number)::BIGINT AS dq_flag_ind,
    nullif(concat_ws(',', if(no_id, 'E1', NULL), if(shared_number, 'E3', NULL)), '') AS dq_config_id,
    nullif(concat_ws(
        '; ',
        if(no_id, 'id is null', NULL),
        if(shared_number, 'several rows share company_id, consent_date, conset_transaction_id', NULL)
    ), '') AS dq_control_msg
FROM checked
