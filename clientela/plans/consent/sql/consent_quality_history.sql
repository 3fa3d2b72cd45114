-- After every file, the whole tables as they then stand are put together and scored afresh.
WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY phase, file_date) AS step
    FROM (SELECT DISTINCT file_date FROM consent_feed), unnest(['LOAD', 'REPLAY']) AS phases(phase)
    WHERE phase = 'LOAD' OR file_date BETWEEN DATE '2026-02-13' AND DATE '2026-02-25'
), written AS MATERIALIZED (
    SELECT step AS written_at, company_id, consent_date, consent_transaction_id, id, is_grant
    FROM steps JOIN staged_consents USING (file_date)
), standing AS (
    SELECT step, written.* FROM steps JOIN written ON written_at <= step
    QUALIFY written_at = max(written_at) OVER (PARTITION BY step, company_id, consent_date)
), marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY step, company_id, consent_date, consent_transaction_id) = 2 AS second_event,
        row_number() OVER (PARTITION BY step, company_id, consent_date, id, is_grant) = 2 AS second_of_person
    FROM standing
), counts AS (
    SELECT phase, file_date, unnest(['E1', 'E2', 'E3', 'G1', 'G2']) AS rule_id,
        count(DISTINCT (company_id, consent_date)) FILTER (written_at = step) AS partitions_replaced,
        count(written_at) AS events, count(*) FILTER (is_grant) AS grants,
        unnest([
            count(written_at) - count(id),
            count(written_at) - count(consent_date),
            count(*) FILTER (second_event),
            count(*) FILTER (is_grant AND company_id NOT IN ('000', '1000')),
            count(*) FILTER (is_grant AND second_of_person)
        ]) AS invalid_records
    FROM steps LEFT JOIN marked USING (step) GROUP BY phase, file_date
)
SELECT phase, file_date, rule_id, partitions_replaced, if(rule_id LIKE 'E%', events, grants) AS total_records,
    invalid_records,
    coalesce((20001 * total_records - 20000 * invalid_records) // nullif(2 * total_records, 0) * 0.01, 100)
        ::DECIMAL(5, 2) AS pct_compliance,
    CASE WHEN pct_compliance >= 100 THEN 'pass' WHEN pct_compliance >= 95 THEN 'warn' ELSE 'fail' END AS dq_status
FROM counts
