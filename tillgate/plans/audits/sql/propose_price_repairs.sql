WITH unreadable AS (
    SELECT price, count(*) AS row_count, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM ({{validate_transactions}}))
    WHERE price_status = 'unreadable' GROUP BY price
), patterns AS (SELECT '(?:\p{Sc}|EUR|GBP|IDR|TRY|USD|Rp|TL)?' AS currency)
SELECT unreadable.*,
       TRY_CAST(replace(regexp_extract(
           price,
           '(?i)^[ \t]*' || currency || ' *([+-]?[0-9]+(?:[.,][0-9]{1,2})?) *' || currency
               || ' *(?:each|apiece)?[ \t\r\n]*$',
           1), ',', '.') AS DOUBLE) AS proposed_price,
       CASE WHEN proposed_price > 0 THEN proposed_price * units END AS held_revenue
FROM unreadable, patterns
