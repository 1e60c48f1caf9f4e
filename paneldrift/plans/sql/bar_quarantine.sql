SELECT ticker, date, loaded_at,
  CASE WHEN open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL THEN 'all_missing'
       ELSE 'missing:' || concat_ws(',', CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
                                    CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
                                    CASE WHEN volume IS NULL THEN 'volume' END) END AS reason
FROM latest_bars
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
