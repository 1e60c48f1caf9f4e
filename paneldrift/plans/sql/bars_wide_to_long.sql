SELECT ticker, date, open, high, low, close, volume FROM complete_bars
