SELECT gender,
       sum(price * quantity) FILTER (NOT added) AS previous_total,
       sum(price * quantity) FILTER (added) AS added_total,
       sum(price * quantity) AS total_transactions
FROM (SELECT *, false AS added FROM stored_fact
      UNION ALL
      SELECT *, true FROM ({{retail_append_new_invoices}}))
GROUP BY gender
