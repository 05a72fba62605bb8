-- The rows of `labelled`, deduplicated, recoded and filtered by price, in that order.
SELECT * REPLACE (
    CASE category WHEN 'Food & Beverage' THEN 'Food and Beverage' ELSE category END AS category,
    {{price_value}} AS price)
FROM (SELECT DISTINCT * FROM labelled)
WHERE {{price_value}} > 0
