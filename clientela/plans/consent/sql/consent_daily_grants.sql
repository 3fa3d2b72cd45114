-- Decisions on the group's purpose by company and day.
SELECT company_id, consent_date, count(*) AS decisions, count(*) FILTER (is_grant) AS grants,
    count(DISTINCT id) FILTER (is_grant) AS people_granting
FROM consent_events WHERE consent_id = 'CP_2' GROUP BY ALL
