WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
),
days AS (
  -- what each row says about the 20 trading days before it
  SELECT ID, STOCK, DATE, unnest(range(1, 21)) AS lag,
         unnest([RET_1, RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14, RET_15, RET_16, RET_17, RET_18, RET_19, RET_20]) AS r,
         unnest([VOLUME_1, VOLUME_2, VOLUME_3, VOLUME_4, VOLUME_5, VOLUME_6, VOLUME_7, VOLUME_8, VOLUME_9, VOLUME_10, VOLUME_11, VOLUME_12, VOLUME_13, VOLUME_14, VOLUME_15, VOLUME_16, VOLUME_17, VOLUME_18, VOLUME_19, VOLUME_20]) AS v
  FROM t
),
latest AS (
  SELECT STOCK, DATE - lag AS day,
         arg_max(r, (DATE, ID)) FILTER (r IS NOT NULL) AS r,
         arg_max(v, (DATE, ID)) FILTER (v IS NOT NULL) AS v
  FROM days GROUP BY ALL
),
filled AS (
  SELECT d.ID, list(coalesce(d.r, l.r) ORDER BY d.lag) AS r, list(coalesce(d.v, l.v) ORDER BY d.lag) AS v,
         sum((d.r IS NULL AND l.r IS NOT NULL)::int + (d.v IS NULL AND l.v IS NOT NULL)::int)::int AS n_restored
  FROM days d JOIN latest l ON d.STOCK = l.STOCK AND d.DATE - d.lag = l.day
  GROUP BY d.ID
)
SELECT ID,
       r[1] AS RET_1, r[2] AS RET_2, r[3] AS RET_3, r[4] AS RET_4, r[5] AS RET_5,
       r[6] AS RET_6, r[7] AS RET_7, r[8] AS RET_8, r[9] AS RET_9, r[10] AS RET_10,
       r[11] AS RET_11, r[12] AS RET_12, r[13] AS RET_13, r[14] AS RET_14, r[15] AS RET_15,
       r[16] AS RET_16, r[17] AS RET_17, r[18] AS RET_18, r[19] AS RET_19, r[20] AS RET_20,
       v[1] AS VOLUME_1, v[2] AS VOLUME_2, v[3] AS VOLUME_3, v[4] AS VOLUME_4, v[5] AS VOLUME_5,
       v[6] AS VOLUME_6, v[7] AS VOLUME_7, v[8] AS VOLUME_8, v[9] AS VOLUME_9, v[10] AS VOLUME_10,
       v[11] AS VOLUME_11, v[12] AS VOLUME_12, v[13] AS VOLUME_13, v[14] AS VOLUME_14, v[15] AS VOLUME_15,
       v[16] AS VOLUME_16, v[17] AS VOLUME_17, v[18] AS VOLUME_18, v[19] AS VOLUME_19, v[20] AS VOLUME_20,
       n_restored
FROM filled
