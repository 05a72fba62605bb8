WITH totals AS (
    SELECT shopping_mall_id, user_id,
           sum(round(price * 100)::BIGINT * quantity)::BIGINT AS revenue_cents
    FROM stored_fact
    WHERE shopping_mall_id IS NOT NULL AND user_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT shopping_mall_id,
       (row_number() OVER (PARTITION BY shopping_mall_id
                           ORDER BY revenue_cents DESC, user_id))::INT AS place,
       user_id, revenue_cents
FROM totals QUALIFY place <= 10
