-- Every price record decoded with a validity flag (DuckDB).
SELECT * FROM ({decoded_prices})
