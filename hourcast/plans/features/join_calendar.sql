-- The price hours on calendar days with their flags.
-- uses: load_prices, load_calendar
SELECT series_id, ts, load_calendar.* EXCLUDE (day_key)
FROM load_prices JOIN load_calendar ON day_key = ts::DATE
