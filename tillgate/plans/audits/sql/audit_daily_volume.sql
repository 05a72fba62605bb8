WITH calendar AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS received_on
    FROM customer_transaction
), days AS (
    SELECT received_on, count(received_at) AS row_count
    FROM calendar LEFT JOIN customer_transaction ON received_at::DATE = received_on GROUP BY ALL
), compared AS (
    SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(e.row_count) END FROM days e
               WHERE d.received_on - e.received_on IN (7, 14, 21, 28)) AS usual_rows
    FROM days d
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'unknown'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'usual' END AS status
FROM compared
