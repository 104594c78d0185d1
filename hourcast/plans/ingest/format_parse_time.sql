-- Each spelling of a time with its count and standard form.
-- uses: timed_ticks
SELECT time_text, count(*) AS n_ticks, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS standard_text
FROM timed_ticks
GROUP BY time_text, ts
