WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((VOLUME_1 / nullif(list_avg([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]), 0)) * 1e6 + 5e-1) / 1e6 AS RELATIVE_VOLUME_1,
       floor((VOLUME_2 / nullif(list_avg([VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]), 0)) * 1e6 + 5e-1) / 1e6 AS RELATIVE_VOLUME_2,
       floor((VOLUME_3 / nullif(list_avg([VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]), 0)) * 1e6 + 5e-1) / 1e6 AS RELATIVE_VOLUME_3,
       floor((VOLUME_4 / nullif(list_avg([VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]), 0)) * 1e6 + 5e-1) / 1e6 AS RELATIVE_VOLUME_4,
       floor((VOLUME_5 / nullif(list_avg([VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]), 0)) * 1e6 + 5e-1) / 1e6 AS RELATIVE_VOLUME_5
FROM t
