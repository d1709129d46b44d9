WITH months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency, count(*) AS order_count,
           sum(total_amount) AS booked, coalesce(sum(total_amount) FILTER (is_cancelled), 0) AS cancelled,
           coalesce(sum(tax_amount) FILTER (NOT is_cancelled), 0) AS tax,
           coalesce(sum(shipping_amount) FILTER (NOT is_cancelled), 0) AS shipping,
           coalesce(sum(subtotal) FILTER (NOT is_cancelled), 0) AS merchandise,
           coalesce(sum(discount_amount) FILTER (NOT is_cancelled), 0) AS discounts
    FROM stg_orders
    GROUP BY order_month, currency
)
SELECT order_month, currency, order_count, booked, cancelled, tax, shipping,
       booked - cancelled - tax - shipping - (merchandise - discounts) AS unexplained,
       merchandise - discounts AS net_sales, discounts
FROM months
