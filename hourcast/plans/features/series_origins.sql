-- Each series' last time, cut to the hour.
-- uses: load_prices
SELECT series_id, date_trunc('hour', max(ts)) AS origin FROM load_prices GROUP BY ALL
