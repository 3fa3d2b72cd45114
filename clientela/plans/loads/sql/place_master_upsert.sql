-- Every place ever seen, as its last snapshot has it.
SELECT DISTINCT company_id, place_id, place_name, segment, status, region, district, mall,
    min(process_date) OVER place AS first_date, process_date AS last_date
FROM place_snapshots WINDOW place AS (PARTITION BY company_id, place_id)
QUALIFY process_date = max(process_date) OVER place
