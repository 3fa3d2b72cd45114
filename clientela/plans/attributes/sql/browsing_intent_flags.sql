-- Whether each user did each action within so many days up to the last event.
WITH ages AS (
    SELECT user_id, action,
        min((SELECT max(ts)::DATE FROM events) - ts::DATE) FILTER (event_type = action) AS age
    FROM events, unnest(['view', 'click', 'signup', 'purchase']) AS actions(action)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, action
)
PIVOT ages ON action IN ('view', 'click', 'signup', 'purchase')
USING max(if(age < 7, 1, 0)) AS "1w", max(if(age < 14, 1, 0)) AS "2w", max(if(age < 21, 1, 0)) AS "3w",
    max(if(age < 30, 1, 0)) AS "1m", max(if(age < 60, 1, 0)) AS "2m"
GROUP BY user_id
