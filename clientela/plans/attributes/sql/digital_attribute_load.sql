-- Each customer's month at a company as the web shop saw it, beside the same month at the tills.
WITH visits AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, id, company_id, count(DISTINCT session_id) AS sessions,
        list(action) AS actions, list(upper(trim(device, ' '))) AS devices, list(identified_by) AS ways
    FROM browsing_events WHERE id IS NOT NULL AND company_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), bought AS (
    SELECT month_start, id, company_id, list(channel_class) AS channels FROM lines GROUP BY ALL
)
SELECT month_start AS process_date, id, company_id, (actions IS NOT NULL)::INT AS visited,
    (list_contains(actions, 'login') IS TRUE)::INT AS logged_in,
    coalesce(sessions, 0) AS sessions,
    (list_contains(devices, 'DESKTOP') IS TRUE)::INT AS device_desktop,
    (list_contains(devices, 'TABLET') IS TRUE)::INT AS device_tablet,
    (list_contains(devices, 'MOBILE') IS TRUE)::INT AS device_mobile,
    (list_contains(ways, 'email') IS TRUE)::INT AS email_identified,
    (list_contains(ways, 'account') IS TRUE)::INT AS account_identified,
    (list_contains(channels, 'DIGITAL') IS TRUE)::INT AS bought_digital,
    (list_contains(channels, 'PRESENCIAL') IS TRUE)::INT AS bought_store
FROM visits FULL JOIN bought USING (month_start, id, company_id)
