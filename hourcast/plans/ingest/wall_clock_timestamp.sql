-- Every tick's time text and its reading.
-- uses: timed_ticks
SELECT tick_id, time_text, ts FROM timed_ticks
