WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", kind, "distinct" FROM (
SELECT 0 AS pos, 'age' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) AS distinct FROM t
UNION ALL
SELECT 1 AS pos, 'gender' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (gender IS NULL) THEN gender END) AS distinct FROM t
UNION ALL
SELECT 2 AS pos, 'home_region' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (home_region IS NULL) THEN home_region END) AS distinct FROM t
UNION ALL
SELECT 3 AS pos, 'occupation' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (occupation IS NULL) THEN occupation END) AS distinct FROM t
UNION ALL
SELECT 4 AS pos, 'device_os' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (device_os IS NULL) THEN device_os END) AS distinct FROM t
UNION ALL
SELECT 5 AS pos, 'daily_screen_hours' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) AS distinct FROM t
UNION ALL
SELECT 6 AS pos, 'social_media_hours' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) AS distinct FROM t
UNION ALL
SELECT 7 AS pos, 'gaming_hours' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) AS distinct FROM t
UNION ALL
SELECT 8 AS pos, 'weekend_screen_hours' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) AS distinct FROM t
UNION ALL
SELECT 9 AS pos, 'sleep_hours' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) AS distinct FROM t
UNION ALL
SELECT 10 AS pos, 'notifications_per_day' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) AS distinct FROM t
UNION ALL
SELECT 11 AS pos, 'app_opens_per_day' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) AS distinct FROM t
UNION ALL
SELECT 12 AS pos, 'night_usage_ratio' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) AS distinct FROM t
UNION ALL
SELECT 13 AS pos, 'stress_score' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) AS distinct FROM t
UNION ALL
SELECT 14 AS pos, 'has_parental_controls' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (has_parental_controls IS NULL) THEN has_parental_controls END) AS distinct FROM t
UNION ALL
SELECT 15 AS pos, 'weekly_data_gb' AS "column", CASE WHEN count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) > 20 THEN 'numeric' ELSE 'categorical' END AS kind, count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) AS distinct FROM t
UNION ALL
SELECT 16 AS pos, 'survey_date' AS "column", 'categorical' AS kind, count(DISTINCT CASE WHEN NOT (survey_date IS NULL) THEN survey_date END) AS distinct FROM t
) ORDER BY pos
