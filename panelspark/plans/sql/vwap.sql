WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT ID,
       floor(((1 + RET_20) * (1 + RET_19) * (1 + RET_18) * (1 + RET_17) * (1 + RET_16) * (1 + RET_15) * (1 + RET_14) * (1 + RET_13) * (1 + RET_12) * (1 + RET_11) * (1 + RET_10) * (1 + RET_9) * (1 + RET_8) * (1 + RET_7) * (1 + RET_6) * (1 + RET_5) * (1 + RET_4) * (1 + RET_3) * (1 + RET_2) * (1 + RET_1) * VOLUME_1 / nullif(list_avg([VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VWAP_1,
       floor(((1 + RET_20) * (1 + RET_19) * (1 + RET_18) * (1 + RET_17) * (1 + RET_16) * (1 + RET_15) * (1 + RET_14) * (1 + RET_13) * (1 + RET_12) * (1 + RET_11) * (1 + RET_10) * (1 + RET_9) * (1 + RET_8) * (1 + RET_7) * (1 + RET_6) * (1 + RET_5) * (1 + RET_4) * (1 + RET_3) * (1 + RET_2) * VOLUME_2 / nullif(list_avg([VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VWAP_2,
       floor(((1 + RET_20) * (1 + RET_19) * (1 + RET_18) * (1 + RET_17) * (1 + RET_16) * (1 + RET_15) * (1 + RET_14) * (1 + RET_13) * (1 + RET_12) * (1 + RET_11) * (1 + RET_10) * (1 + RET_9) * (1 + RET_8) * (1 + RET_7) * (1 + RET_6) * (1 + RET_5) * (1 + RET_4) * (1 + RET_3) * VOLUME_3 / nullif(list_avg([VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VWAP_3,
       floor(((1 + RET_20) * (1 + RET_19) * (1 + RET_18) * (1 + RET_17) * (1 + RET_16) * (1 + RET_15) * (1 + RET_14) * (1 + RET_13) * (1 + RET_12) * (1 + RET_11) * (1 + RET_10) * (1 + RET_9) * (1 + RET_8) * (1 + RET_7) * (1 + RET_6) * (1 + RET_5) * (1 + RET_4) * VOLUME_4 / nullif(list_avg([VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VWAP_4,
       floor(((1 + RET_20) * (1 + RET_19) * (1 + RET_18) * (1 + RET_17) * (1 + RET_16) * (1 + RET_15) * (1 + RET_14) * (1 + RET_13) * (1 + RET_12) * (1 + RET_11) * (1 + RET_10) * (1 + RET_9) * (1 + RET_8) * (1 + RET_7) * (1 + RET_6) * (1 + RET_5) * VOLUME_5 / nullif(list_avg([VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) + 1e-8, 0)) * 1e6 + 5e-1) / 1e6 AS VWAP_5
FROM t
