SELECT *, if(event_time IS NULL, 'no_event_time', 'event_time_out_of_range') AS reason
FROM trades
WHERE event_time IS NULL OR event_time NOT BETWEEN -4503599627370496 AND 4503599627370496
