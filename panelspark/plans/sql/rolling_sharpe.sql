WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((list_avg([RET_1, RET_2, RET_3, RET_4, RET_5]) / nullif(list_stddev_samp([RET_1, RET_2, RET_3, RET_4, RET_5]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS ROLLING_SHARPE
FROM t
