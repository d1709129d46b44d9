SELECT row_number() OVER (ORDER BY count(*) DESC, page_url) AS row_no, page_url, count(*) AS estimated_events
FROM distinct_events
WHERE page_url IS NOT NULL
GROUP BY page_url
QUALIFY row_no <= 50
