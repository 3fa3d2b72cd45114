-- The policies of each type that a person holds on 31 January.
WITH policies AS (
    SELECT *, product_type = kind AS own,
        own AND status = 'vigente' AND start_date <= DATE '2026-01-31'
            AND coalesce(end_date >= DATE '2026-01-31', true) AS held
    FROM contracts, unnest(['vida', 'soat', 'vehicular', 'viaje']) AS kinds(kind)
    WHERE report_date = DATE '2026-01-01' AND contract_kind = 'insurance'
), by_kind AS (
    SELECT id, kind, count(*) FILTER (held) AS held_count, min(start_date) FILTER (held) AS first_start,
        sum(if(held, balance, 0))::DECIMAL(18, 2) AS premiums,
        count(*) FILTER (own AND status = 'anulada') AS cancellations,
        coalesce(sum(claims) FILTER (own), 0)::BIGINT AS claim_count
    FROM policies GROUP BY id, kind
), wide AS (
    PIVOT by_kind ON kind IN ('vida', 'soat', 'vehicular', 'viaje')
    USING max(if(held_count > 0, 1, 0)) AS active, max(held_count) AS policies, max(first_start) AS since,
        max(date_diff('month', first_start, DATE '2026-01-31')::INTEGER) AS months, max(premiums) AS premium,
        max(cancellations) AS cancelled, max(claim_count) AS claims
    GROUP BY id
)
SELECT *, vida_active + soat_active + vehicular_active + viaje_active AS active_types FROM wide
