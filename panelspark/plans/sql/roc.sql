WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((100 * (RET_1 - list_avg([RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14])) / nullif(list_avg([RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS ROC
FROM t
