WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_test
),
m AS (SELECT median(RET_1) AS m FROM t),
s AS (SELECT ID, DATE, 0.5 - 4 * coalesce(RET_1, m.m) AS p FROM t, m),
q AS (SELECT DATE, median(p) AS mp FROM s GROUP BY DATE)
SELECT s.ID, s.DATE, floor((s.p) * 1e6 + 5e-1) / 1e6 AS p, CASE WHEN s.p > q.mp THEN 1 ELSE 0 END::INTEGER AS prediction
FROM s JOIN q ON s.DATE = q.DATE
