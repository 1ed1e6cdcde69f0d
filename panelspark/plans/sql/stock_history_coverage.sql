WITH t AS (
  -- one row per ID, NaN read as missing
  SELECT DISTINCT ID, STOCK, DATE, SECTOR, INDUSTRY_GROUP, INDUSTRY, SUB_INDUSTRY,
         CASE WHEN isnan(COLUMNS('^(RET|VOLUME)_[0-9]+$')) THEN NULL ELSE COLUMNS('^(RET|VOLUME)_[0-9]+$') END
  FROM panel_train
)
SELECT STOCK, count(*)::BIGINT AS n_rows, min(DATE) AS first_date, max(DATE) AS last_date,
       (max(DATE) - min(DATE) + 1 - count(DISTINCT DATE))::BIGINT AS gaps,
       sum(CASE WHEN coalesce(RET_1, RET_2, RET_3, RET_4, RET_5, RET_6, RET_7, RET_8, RET_9, RET_10, RET_11, RET_12, RET_13, RET_14, RET_15, RET_16, RET_17, RET_18, RET_19, RET_20) IS NULL THEN 1 ELSE 0 END)::BIGINT AS blank_rows,
       count(DISTINCT SECTOR)::BIGINT AS sectors
FROM t GROUP BY STOCK
