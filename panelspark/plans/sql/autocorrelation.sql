WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
),
p AS (SELECT STOCK, RET_1, RET_2 FROM t WHERE RET_1 IS NOT NULL AND RET_2 IS NOT NULL),
s AS (
  SELECT STOCK, count(*) AS n,
         min(RET_1) = max(RET_1) OR min(RET_2) = max(RET_2) AS constant,
         regr_sxy(RET_2, RET_1) / nullif(sqrt(regr_sxx(RET_2, RET_1) * regr_syy(RET_2, RET_1)), 0) AS c
  FROM p GROUP BY STOCK
)
SELECT k.STOCK, floor((CASE WHEN s.n > 0 THEN CASE WHEN s.constant THEN 0 ELSE s.c END END) * 1e6 + 5e-1) / 1e6 AS AUTO_CORR
FROM (SELECT DISTINCT STOCK FROM t) k LEFT JOIN s ON k.STOCK = s.STOCK
