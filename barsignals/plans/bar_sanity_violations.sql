-- Valid bars failing a sanity check (DuckDB).
WITH d AS (SELECT * FROM ({decoded_prices}) WHERE is_valid)
SELECT topic, "partition", "offset", symbol, high < low AS high_below_low, (open < low OR open > high) AS open_outside,
       (close < low OR close > high) AS close_outside, (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS non_positive,
       volume < 0 AS negative_volume
FROM d
WHERE high < low OR open < low OR open > high OR close < low OR close > high OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0
