-- Symbol and bar-date pairs that arrive more than once, and how many different bars the copies hold (DuckDB).
SELECT symbol, timestamp_text AS bar_text, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS distinct_bars,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ({decoded_prices})
WHERE is_valid AND regexp_full_match(topic, 'prices', 'i') AND timestamp_text IS NOT NULL
GROUP BY symbol, timestamp_text HAVING count(*) > 1
