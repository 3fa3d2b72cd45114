-- The education group in the latest report of each document that the identity map also has.
WITH documents AS (
    SELECT upper(sha256(lpad(doc_type, 2, '0') || lpad(id, 15, '0'))) AS person_hash, report_date, education_raw
    FROM (FROM contract_reports UNION ALL BY NAME FROM party_identity)
    WHERE length(doc_type) BETWEEN 1 AND 2 AND length(id) BETWEEN 1 AND 15
)
SELECT person_hash,
    coalesce(
        (SELECT min(label) FROM code_lists WHERE list_name = 'education' AND code = education_raw), 'Sin categoria'
    ) AS education,
    report_date
FROM documents
WHERE report_date IS NOT NULL AND person_hash IN (SELECT person_hash FROM documents WHERE report_date IS NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY person_hash ORDER BY report_date DESC, education_raw DESC)
