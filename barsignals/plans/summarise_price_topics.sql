-- Five-arrival batch summaries per symbol (DuckDB).
SELECT * FROM ({price_batches})
