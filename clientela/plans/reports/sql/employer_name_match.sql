-- Every payment against every employer name.
WITH employers AS (
    SELECT DISTINCT code AS employer_name, label AS business_line
    FROM code_lists WHERE list_name = 'employer' AND code <> ''
)
SELECT id, employer_name, business_line, count(*) AS payments, max(transaction_date) AS last_date
FROM terminal_payments JOIN employers ON contains(upper(business_description), upper(employer_name))
GROUP BY ALL
