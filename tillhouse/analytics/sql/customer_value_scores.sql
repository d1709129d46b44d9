SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM (
    SELECT customer_id, CAST(DATE '2025-06-18' - max(order_date) AS INTEGER) AS recency_days, count(*) AS order_count,
           sum(total_amount) AS revenue
    FROM dated_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
