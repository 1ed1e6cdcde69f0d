WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
),
k AS (SELECT l.RET FROM t JOIN panel_labels l ON t.ID = l.ID WHERE NOT (coalesce(RET_1, RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14, RET_15, RET_16, RET_17, RET_18, RET_19, RET_20) IS NULL) AND l.RET IS NOT NULL),
c AS (SELECT RET, count(*)::BIGINT AS n FROM k GROUP BY RET)
SELECT RET, n, floor((100.0 * n / sum(n) OVER ()) * 1e6 + 5e-1) / 1e6 AS pct FROM c
