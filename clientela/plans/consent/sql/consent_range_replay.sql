-- A partition ends with the last replayed file that has events for it, else with the last of all files.
SELECT company_id, consent_date, file_date AS source_file_date, count(*) AS events,
    count(*) FILTER (is_grant) AS grants
FROM staged_consents
GROUP BY company_id, consent_date, file_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, consent_date
    ORDER BY file_date BETWEEN DATE '2026-02-13' AND DATE '2026-02-25' DESC, file_date DESC
)
