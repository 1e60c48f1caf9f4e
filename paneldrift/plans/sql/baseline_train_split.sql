SELECT ticker, date, position, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
FROM (SELECT ticker, date, row_number() OVER (ORDER BY date, ticker) AS position, count(*) OVER () AS n
      FROM featured_table WHERE period = 'baseline')
