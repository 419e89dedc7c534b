WITH target AS (
    SELECT ticker, (bar_time AT TIME ZONE 'UTC')::DATE AS trade_date,
        open_price, high_price, low_price, close_price, volume
    FROM archive_bars
), changes AS (
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT *, 'kept' AS change_kind FROM target ANTI JOIN changes USING (ticker, trade_date)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN target USING (ticker, trade_date)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN target USING (ticker, trade_date)
