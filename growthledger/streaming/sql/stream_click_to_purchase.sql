WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT purchase.user_id, purchase.ts AS purchased_at, max(click.ts) AS clicked_at,
       date_sub('second', max(click.ts), purchase.ts) AS seconds_to_purchase
FROM actions AS purchase
LEFT JOIN actions AS click
    ON click.step = 'click' AND click.user_id = purchase.user_id
   AND click.ts < purchase.ts AND click.ts >= purchase.ts - INTERVAL 60 MINUTE
WHERE purchase.step = 'purchase'
GROUP BY purchase.user_id, purchase.ts
