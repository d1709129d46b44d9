SELECT row_number() OVER (ORDER BY sum(c.revenue) DESC, category) AS row_no, category, sum(c.revenue) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM category_last_days c
GROUP BY category
