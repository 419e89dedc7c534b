-- Each tick once, with its amount as text and its message; both null if it carries no price.
SELECT *, strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S ') || coin || ' price (USD): ' || amount AS message
FROM (
    SELECT DISTINCT tick_id, upper(coin) AS coin, polled_at,
        CASE WHEN json_valid(payload) THEN
            nullif(regexp_extract(json_extract(payload, '$.data.amount')::VARCHAR, '^"(\d+(\.\d+)?)"$', 1), '')
        END AS amount
    FROM spot_ticks
)
