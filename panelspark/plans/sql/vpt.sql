WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor((VOLUME_19 * (RET_19 - RET_20) / nullif(RET_20 + 1e-8, 0) + VOLUME_18 * (RET_18 - RET_19) / nullif(RET_19 + 1e-8, 0) + VOLUME_17 * (RET_17 - RET_18) / nullif(RET_18 + 1e-8, 0) + VOLUME_16 * (RET_16 - RET_17) / nullif(RET_17 + 1e-8, 0) + VOLUME_15 * (RET_15 - RET_16) / nullif(RET_16 + 1e-8, 0) + VOLUME_14 * (RET_14 - RET_15) / nullif(RET_15 + 1e-8, 0) + VOLUME_13 * (RET_13 - RET_14) / nullif(RET_14 + 1e-8, 0) + VOLUME_12 * (RET_12 - RET_13) / nullif(RET_13 + 1e-8, 0) + VOLUME_11 * (RET_11 - RET_12) / nullif(RET_12 + 1e-8, 0) + VOLUME_10 * (RET_10 - RET_11) / nullif(RET_11 + 1e-8, 0) + VOLUME_9 * (RET_9 - RET_10) / nullif(RET_10 + 1e-8, 0) + VOLUME_8 * (RET_8 - RET_9) / nullif(RET_9 + 1e-8, 0) + VOLUME_7 * (RET_7 - RET_8) / nullif(RET_8 + 1e-8, 0) + VOLUME_6 * (RET_6 - RET_7) / nullif(RET_7 + 1e-8, 0) + VOLUME_5 * (RET_5 - RET_6) / nullif(RET_6 + 1e-8, 0) + VOLUME_4 * (RET_4 - RET_5) / nullif(RET_5 + 1e-8, 0) + VOLUME_3 * (RET_3 - RET_4) / nullif(RET_4 + 1e-8, 0) + VOLUME_2 * (RET_2 - RET_3) / nullif(RET_3 + 1e-8, 0) + VOLUME_1 * (RET_1 - RET_2) / nullif(RET_2 + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VPT
FROM t
