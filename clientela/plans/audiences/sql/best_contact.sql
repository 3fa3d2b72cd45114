-- Per person, the authorized e-mail row from the most trusted company, then the newest.
SELECT id, company_id, hash_email, cell_phone, full_name, contact_email_update_date
FROM contact_points
WHERE process_date = DATE '2026-02-01' AND id IS NOT NULL AND hash_email IS NOT NULL AND flag_group_authorized
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY list_position(['010', '025'], company_id), contact_email_update_date DESC, hash_email DESC,
        cell_phone DESC, company_id DESC, full_name DESC
)
