WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
),
k AS (SELECT t.*, l.RET FROM t JOIN panel_labels l ON t.ID = l.ID WHERE NOT (coalesce(RET_1, RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14, RET_15, RET_16, RET_17, RET_18, RET_19, RET_20) IS NULL)),
r AS (
  SELECT ID, RET, row_number() OVER (PARTITION BY RET ORDER BY CAST(concat('0x', substr(md5(concat('42:', CAST(ID AS VARCHAR))), 1, 8)) AS BIGINT), ID) AS rk, count(*) OVER (PARTITION BY RET) AS n
  FROM k
)
SELECT ID, RET, rk <= ceil(0.2 * n) AS holdout FROM r
