SELECT ticker, date, open, high, low, close, volume, sector FROM bars_with_sector
