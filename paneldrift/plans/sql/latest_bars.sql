SELECT ticker, date, open, high, low, close, volume, loaded_at FROM latest_bars
