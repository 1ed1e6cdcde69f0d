WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
),
r AS (
  SELECT ID,
         VOLUME_1 / nullif(list_avg([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10]), 0) AS SPIKE_RATIO_1,
         VOLUME_2 / nullif(list_avg([VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10]), 0) AS SPIKE_RATIO_2,
         VOLUME_3 / nullif(list_avg([VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10]), 0) AS SPIKE_RATIO_3,
         VOLUME_4 / nullif(list_avg([VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10]), 0) AS SPIKE_RATIO_4,
         VOLUME_5 / nullif(list_avg([VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10]), 0) AS SPIKE_RATIO_5
  FROM t
),
th AS (SELECT avg(SPIKE_RATIO_1) + stddev_samp(SPIKE_RATIO_1) AS th FROM r)
SELECT ID,
       floor((SPIKE_RATIO_1) * 1e6 + 5e-1) / 1e6 AS SPIKE_RATIO_1,
       floor((SPIKE_RATIO_2) * 1e6 + 5e-1) / 1e6 AS SPIKE_RATIO_2,
       floor((SPIKE_RATIO_3) * 1e6 + 5e-1) / 1e6 AS SPIKE_RATIO_3,
       floor((SPIKE_RATIO_4) * 1e6 + 5e-1) / 1e6 AS SPIKE_RATIO_4,
       floor((SPIKE_RATIO_5) * 1e6 + 5e-1) / 1e6 AS SPIKE_RATIO_5,
       CASE WHEN abs(SPIKE_RATIO_1) > th THEN 1 ELSE 0 END::INTEGER AS SPIKE_DETECTED_1,
       CASE WHEN abs(SPIKE_RATIO_2) > th THEN 1 ELSE 0 END::INTEGER AS SPIKE_DETECTED_2,
       CASE WHEN abs(SPIKE_RATIO_3) > th THEN 1 ELSE 0 END::INTEGER AS SPIKE_DETECTED_3,
       CASE WHEN abs(SPIKE_RATIO_4) > th THEN 1 ELSE 0 END::INTEGER AS SPIKE_DETECTED_4,
       CASE WHEN abs(SPIKE_RATIO_5) > th THEN 1 ELSE 0 END::INTEGER AS SPIKE_DETECTED_5
FROM r, th
