WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((100 * (list_avg([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5]) - list_avg([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20])) / nullif(list_avg([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VO
FROM t
