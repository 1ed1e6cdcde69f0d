WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((VOLUME_19 * coalesce(sign(RET_19 - RET_20), 0) + VOLUME_18 * coalesce(sign(RET_18 - RET_19), 0) + VOLUME_17 * coalesce(sign(RET_17 - RET_18), 0) + VOLUME_16 * coalesce(sign(RET_16 - RET_17), 0) + VOLUME_15 * coalesce(sign(RET_15 - RET_16), 0) + VOLUME_14 * coalesce(sign(RET_14 - RET_15), 0) + VOLUME_13 * coalesce(sign(RET_13 - RET_14), 0) + VOLUME_12 * coalesce(sign(RET_12 - RET_13), 0) + VOLUME_11 * coalesce(sign(RET_11 - RET_12), 0) + VOLUME_10 * coalesce(sign(RET_10 - RET_11), 0) + VOLUME_9 * coalesce(sign(RET_9 - RET_10), 0) + VOLUME_8 * coalesce(sign(RET_8 - RET_9), 0) + VOLUME_7 * coalesce(sign(RET_7 - RET_8), 0) + VOLUME_6 * coalesce(sign(RET_6 - RET_7), 0) + VOLUME_5 * coalesce(sign(RET_5 - RET_6), 0) + VOLUME_4 * coalesce(sign(RET_4 - RET_5), 0) + VOLUME_3 * coalesce(sign(RET_3 - RET_4), 0) + VOLUME_2 * coalesce(sign(RET_2 - RET_3), 0) + VOLUME_1 * coalesce(sign(RET_1 - RET_2), 0)) * 1e6 + 5e-1) / 1e6 AS OBV
FROM t
