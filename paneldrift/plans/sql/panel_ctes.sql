-- Cleaning and feature build over the raw tables, as named CTEs:
-- latest_bars, complete_bars, bars_with_sector, base_table, structured_table, featured_table.
latest_bars AS (
  SELECT ticker, CAST(trade_date AS DATE) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         loaded_at
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(trade_date AS DATE) ORDER BY loaded_at DESC) = 1
),
complete_bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM latest_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
),
bars_with_sector AS (
  SELECT c.ticker, c.date, c.open, c.high, c.low, c.close, c.volume, s.sector
  FROM complete_bars c ASOF JOIN sectors s ON c.ticker = s.ticker AND c.date >= s.as_of
  WHERE s.sector IS NOT NULL
),
base_1 AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return
  FROM bars_with_sector
),
base_2 AS (
  SELECT *,
    CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 END AS volatility_30d,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200
  FROM base_1
  WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
base_table AS (
  SELECT date, ticker, open, high, low, close, volume, sector, daily_return, volatility_30d,
         ma_50, ma_200, CAST(CASE WHEN ma_50 > ma_200 THEN 1 ELSE 0 END AS INTEGER) AS golden_cross,
         coalesce((SELECT r.regime FROM regimes r WHERE r.before_date IS NOT NULL AND r.before_date > b.date
                   ORDER BY r.ord LIMIT 1),
                  (SELECT r.regime FROM regimes r WHERE r.before_date IS NULL ORDER BY r.ord LIMIT 1)) AS regime
  FROM base_2 b
  WHERE daily_return IS NOT NULL AND volatility_30d IS NOT NULL AND ma_50 IS NOT NULL AND ma_200 IS NOT NULL
),
structured_1 AS (
  SELECT b.*,
    coalesce((SELECT p.period FROM periods p WHERE b.date BETWEEN p.start_date AND p.end_date ORDER BY p.ord LIMIT 1), 'unknown') AS period,
    CAST(coalesce((SELECT p.drift_label FROM periods p WHERE b.date BETWEEN p.start_date AND p.end_date ORDER BY p.ord LIMIT 1), -1) AS INTEGER) AS drift_label,
    CASE WHEN count(daily_return) OVER w60 = 60
         THEN (daily_return - avg(daily_return) OVER w60) / (stddev_samp(daily_return) OVER w60 + 1e-9) END AS return_zscore,
    CASE WHEN count(volatility_30d) OVER w120 = 120
         THEN volatility_30d / (avg(volatility_30d) OVER w120 + 1e-9) END AS volatility_ratio,
    CASE WHEN count(volume) OVER w60 = 60
         THEN (volume - avg(volume) OVER w60) / (stddev_samp(volume) OVER w60 + 1e-9) END AS volume_zscore
  FROM base_table b
  WINDOW w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         w120 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
),
structured_table AS (
  SELECT * FROM structured_1
  WHERE return_zscore IS NOT NULL AND volatility_ratio IS NOT NULL AND volume_zscore IS NOT NULL
),
featured_1 AS (
  SELECT s.*,
    close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS momentum_5d,
    close / NULLIF(lag(close, 20) OVER w, 0) - 1 AS momentum_20d,
    (close - max(close) OVER w31) / NULLIF(max(close) OVER w31, 0) AS drawdown,
    volume / NULLIF(avg(volume) OVER w31 + 1, 0) AS volume_ratio,
    avg(daily_return) OVER (PARTITION BY sector, date) AS sector_avg_return,
    avg(volatility_30d) OVER (PARTITION BY sector, date) AS sector_avg_volatility
  FROM structured_table s
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w31 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
),
featured_table AS (
  SELECT date, ticker, sector, period, drift_label, close, daily_return, volatility_30d, return_zscore,
         volatility_ratio, volume_zscore, momentum_5d, momentum_20d, drawdown, volume_ratio,
         sector_avg_return, sector_avg_volatility, daily_return - sector_avg_return AS return_vs_sector,
         golden_cross
  FROM featured_1
  WHERE momentum_5d IS NOT NULL AND momentum_20d IS NOT NULL AND drawdown IS NOT NULL
    AND volume_ratio IS NOT NULL AND sector_avg_return IS NOT NULL AND sector_avg_volatility IS NOT NULL
)
