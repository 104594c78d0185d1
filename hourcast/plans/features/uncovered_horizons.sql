-- The future hours of each series that the calendar lacks.
-- uses: future_frame, series_origins, load_calendar
SELECT series_id, origin, count(*) AS n_lost, min(ts::DATE) AS first_lost_day
FROM future_frame JOIN series_origins USING (series_id)
WHERE ts::DATE NOT IN (SELECT day_key FROM load_calendar)
GROUP BY ALL
