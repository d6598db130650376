WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", target_0_missing_rate, target_1_missing_rate FROM (
SELECT 0 AS pos, 'age' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((age IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((age IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 1 AS pos, 'gender' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((gender IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((gender IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 2 AS pos, 'home_region' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((home_region IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((home_region IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 3 AS pos, 'occupation' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((occupation IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((occupation IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 4 AS pos, 'device_os' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((device_os IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((device_os IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 5 AS pos, 'daily_screen_hours' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 6 AS pos, 'social_media_hours' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((social_media_hours IS NULL OR isnan(social_media_hours)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((social_media_hours IS NULL OR isnan(social_media_hours)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 7 AS pos, 'gaming_hours' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((gaming_hours IS NULL OR isnan(gaming_hours)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((gaming_hours IS NULL OR isnan(gaming_hours)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 8 AS pos, 'weekend_screen_hours' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 9 AS pos, 'sleep_hours' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((sleep_hours IS NULL OR isnan(sleep_hours)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((sleep_hours IS NULL OR isnan(sleep_hours)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 10 AS pos, 'notifications_per_day' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((notifications_per_day IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((notifications_per_day IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 11 AS pos, 'app_opens_per_day' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((app_opens_per_day IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((app_opens_per_day IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 12 AS pos, 'night_usage_ratio' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 13 AS pos, 'stress_score' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((stress_score IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((stress_score IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 14 AS pos, 'has_parental_controls' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((has_parental_controls IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((has_parental_controls IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 15 AS pos, 'weekly_data_gb' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((weekly_data_gb IS NULL OR isnan(weekly_data_gb)) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((weekly_data_gb IS NULL OR isnan(weekly_data_gb)) AS DOUBLE) END) AS target_1_missing_rate FROM t
UNION ALL
SELECT 16 AS pos, 'survey_date' AS "column", avg(CASE WHEN addicted_label = 0 THEN CAST((survey_date IS NULL) AS DOUBLE) END) AS target_0_missing_rate, avg(CASE WHEN addicted_label = 1 THEN CAST((survey_date IS NULL) AS DOUBLE) END) AS target_1_missing_rate FROM t
) ORDER BY pos
