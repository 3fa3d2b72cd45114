-- What each customer did with each category in the last days of February 2026.
SELECT id, upper(trim(category, ' ')) AS category,
    (count(*) FILTER (action = 'product_view' AND age < 7) > 0)::INT AS viewed_1w,
    (count(*) FILTER (action = 'product_view' AND age < 14) > 0)::INT AS viewed_2w,
    (count(*) FILTER (action = 'product_view' AND age < 21) > 0)::INT AS viewed_3w,
    (count(*) FILTER (action = 'product_view' AND age < 30) > 0)::INT AS viewed_1m,
    (count(*) FILTER (action = 'product_view' AND age < 60) > 0)::INT AS viewed_2m,
    (count(*) FILTER (action = 'add_to_cart' AND age < 7) > 0)::INT AS carted_1w,
    (count(*) FILTER (action = 'add_to_cart' AND age < 14) > 0)::INT AS carted_2w,
    (count(*) FILTER (action = 'add_to_cart' AND age < 21) > 0)::INT AS carted_3w,
    (count(*) FILTER (action = 'add_to_cart' AND age < 30) > 0)::INT AS carted_1m,
    (count(*) FILTER (action = 'add_to_cart' AND age < 60) > 0)::INT AS carted_2m,
    (count(*) FILTER (action = 'view_cart' AND age < 7) > 0)::INT AS saw_cart_1w,
    (count(*) FILTER (action = 'view_cart' AND age < 14) > 0)::INT AS saw_cart_2w,
    (count(*) FILTER (action = 'view_cart' AND age < 21) > 0)::INT AS saw_cart_3w,
    (count(*) FILTER (action = 'view_cart' AND age < 30) > 0)::INT AS saw_cart_1m,
    (count(*) FILTER (action = 'view_cart' AND age < 60) > 0)::INT AS saw_cart_2m,
    DATE '2026-02-01' AS process_date
FROM (SELECT *, DATE '2026-02-28' - event_time::DATE AS age FROM browsing_events)
WHERE id IS NOT NULL AND category IS NOT NULL AND company_id IN ('011', '024') AND age BETWEEN 0 AND 59
GROUP BY 1, 2
