SELECT date, count(*) AS sessions,
       count(*) FILTER ('page_view' IN steps) AS page_views,
       count(*) FILTER ('product_view' IN steps) AS product_views,
       count(*) FILTER ('add_to_cart' IN steps) AS add_to_carts,
       count(*) FILTER ('checkout_start' IN steps) AS checkouts,
       count(*) FILTER ('purchase_complete' IN steps) AS purchases,
       CAST(round(purchases * 10000 / sessions) / 100 AS DECIMAL(22, 2)) AS cvr_pct,
       CAST(round(add_to_carts * 10000 / nullif(product_views, 0)) / 100 AS DECIMAL(22, 2)) AS cart_rate_pct
FROM (SELECT min(event_date) AS date, list(DISTINCT event_type) AS steps FROM distinct_events GROUP BY session_id)
GROUP BY date
