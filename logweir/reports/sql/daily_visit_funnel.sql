WITH steps AS (
    SELECT log_date, (client_ip, user_agent) AS visitor, ts,
        CASE WHEN status_code BETWEEN 200 AND 399 THEN path END AS page
    FROM client_requests
),
items AS (
    SELECT *, min(ts) FILTER (starts_with(page, '/item/')) OVER (PARTITION BY log_date, visitor) AS item_at FROM steps
),
baskets AS (
    SELECT *, min(ts) FILTER (page = '/basket' AND ts > item_at) OVER (PARTITION BY log_date, visitor) AS basket_at
    FROM items
)
SELECT log_date, count(DISTINCT visitor) AS visitors,
    count(DISTINCT visitor) FILTER (item_at IS NOT NULL) AS saw_item,
    count(DISTINCT visitor) FILTER (basket_at IS NOT NULL) AS then_basket,
    count(DISTINCT visitor) FILTER (page = '/checkout' AND ts > basket_at) AS then_checkout
FROM baskets
GROUP BY log_date
