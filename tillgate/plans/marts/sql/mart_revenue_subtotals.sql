SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                      CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                      CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
       month, gender, category, count(*) AS row_count, sum(price * quantity) AS revenue
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM stored_fact)
GROUP BY CUBE (month, gender, category)
HAVING count(*) > 0
