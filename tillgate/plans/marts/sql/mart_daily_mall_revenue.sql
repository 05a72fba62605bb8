SELECT invoice_date, shopping_mall_id, count(*) AS row_count,
       count(DISTINCT invoice_no) AS invoices, sum(quantity)::BIGINT AS units,
       sum(price * quantity) AS revenue
FROM stored_fact GROUP BY ALL
