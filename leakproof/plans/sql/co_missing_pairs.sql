WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT CAST(row_number() OVER (ORDER BY count DESC, l, r) AS INTEGER) AS rank, "left", "right", count FROM (
SELECT 0 AS l, 1 AS r, 'age' AS "left", 'gender' AS "right", count_if((age IS NULL) AND (gender IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 2 AS r, 'age' AS "left", 'home_region' AS "right", count_if((age IS NULL) AND (home_region IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 3 AS r, 'age' AS "left", 'occupation' AS "right", count_if((age IS NULL) AND (occupation IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 4 AS r, 'age' AS "left", 'device_os' AS "right", count_if((age IS NULL) AND (device_os IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 5 AS r, 'age' AS "left", 'daily_screen_hours' AS "right", count_if((age IS NULL) AND (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS count FROM t
UNION ALL
SELECT 0 AS l, 6 AS r, 'age' AS "left", 'social_media_hours' AS "right", count_if((age IS NULL) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 0 AS l, 7 AS r, 'age' AS "left", 'gaming_hours' AS "right", count_if((age IS NULL) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 0 AS l, 8 AS r, 'age' AS "left", 'weekend_screen_hours' AS "right", count_if((age IS NULL) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 0 AS l, 9 AS r, 'age' AS "left", 'sleep_hours' AS "right", count_if((age IS NULL) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 0 AS l, 10 AS r, 'age' AS "left", 'notifications_per_day' AS "right", count_if((age IS NULL) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 11 AS r, 'age' AS "left", 'app_opens_per_day' AS "right", count_if((age IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 12 AS r, 'age' AS "left", 'night_usage_ratio' AS "right", count_if((age IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 0 AS l, 13 AS r, 'age' AS "left", 'stress_score' AS "right", count_if((age IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 14 AS r, 'age' AS "left", 'has_parental_controls' AS "right", count_if((age IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 0 AS l, 15 AS r, 'age' AS "left", 'weekly_data_gb' AS "right", count_if((age IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 0 AS l, 16 AS r, 'age' AS "left", 'survey_date' AS "right", count_if((age IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 2 AS r, 'gender' AS "left", 'home_region' AS "right", count_if((gender IS NULL) AND (home_region IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 3 AS r, 'gender' AS "left", 'occupation' AS "right", count_if((gender IS NULL) AND (occupation IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 4 AS r, 'gender' AS "left", 'device_os' AS "right", count_if((gender IS NULL) AND (device_os IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 5 AS r, 'gender' AS "left", 'daily_screen_hours' AS "right", count_if((gender IS NULL) AND (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS count FROM t
UNION ALL
SELECT 1 AS l, 6 AS r, 'gender' AS "left", 'social_media_hours' AS "right", count_if((gender IS NULL) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 1 AS l, 7 AS r, 'gender' AS "left", 'gaming_hours' AS "right", count_if((gender IS NULL) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 1 AS l, 8 AS r, 'gender' AS "left", 'weekend_screen_hours' AS "right", count_if((gender IS NULL) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 1 AS l, 9 AS r, 'gender' AS "left", 'sleep_hours' AS "right", count_if((gender IS NULL) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 1 AS l, 10 AS r, 'gender' AS "left", 'notifications_per_day' AS "right", count_if((gender IS NULL) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 11 AS r, 'gender' AS "left", 'app_opens_per_day' AS "right", count_if((gender IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 12 AS r, 'gender' AS "left", 'night_usage_ratio' AS "right", count_if((gender IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 1 AS l, 13 AS r, 'gender' AS "left", 'stress_score' AS "right", count_if((gender IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 14 AS r, 'gender' AS "left", 'has_parental_controls' AS "right", count_if((gender IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 1 AS l, 15 AS r, 'gender' AS "left", 'weekly_data_gb' AS "right", count_if((gender IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 1 AS l, 16 AS r, 'gender' AS "left", 'survey_date' AS "right", count_if((gender IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 3 AS r, 'home_region' AS "left", 'occupation' AS "right", count_if((home_region IS NULL) AND (occupation IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 4 AS r, 'home_region' AS "left", 'device_os' AS "right", count_if((home_region IS NULL) AND (device_os IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 5 AS r, 'home_region' AS "left", 'daily_screen_hours' AS "right", count_if((home_region IS NULL) AND (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS count FROM t
UNION ALL
SELECT 2 AS l, 6 AS r, 'home_region' AS "left", 'social_media_hours' AS "right", count_if((home_region IS NULL) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 2 AS l, 7 AS r, 'home_region' AS "left", 'gaming_hours' AS "right", count_if((home_region IS NULL) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 2 AS l, 8 AS r, 'home_region' AS "left", 'weekend_screen_hours' AS "right", count_if((home_region IS NULL) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 2 AS l, 9 AS r, 'home_region' AS "left", 'sleep_hours' AS "right", count_if((home_region IS NULL) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 2 AS l, 10 AS r, 'home_region' AS "left", 'notifications_per_day' AS "right", count_if((home_region IS NULL) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 11 AS r, 'home_region' AS "left", 'app_opens_per_day' AS "right", count_if((home_region IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 12 AS r, 'home_region' AS "left", 'night_usage_ratio' AS "right", count_if((home_region IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 2 AS l, 13 AS r, 'home_region' AS "left", 'stress_score' AS "right", count_if((home_region IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 14 AS r, 'home_region' AS "left", 'has_parental_controls' AS "right", count_if((home_region IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 2 AS l, 15 AS r, 'home_region' AS "left", 'weekly_data_gb' AS "right", count_if((home_region IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 2 AS l, 16 AS r, 'home_region' AS "left", 'survey_date' AS "right", count_if((home_region IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 4 AS r, 'occupation' AS "left", 'device_os' AS "right", count_if((occupation IS NULL) AND (device_os IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 5 AS r, 'occupation' AS "left", 'daily_screen_hours' AS "right", count_if((occupation IS NULL) AND (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS count FROM t
UNION ALL
SELECT 3 AS l, 6 AS r, 'occupation' AS "left", 'social_media_hours' AS "right", count_if((occupation IS NULL) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 3 AS l, 7 AS r, 'occupation' AS "left", 'gaming_hours' AS "right", count_if((occupation IS NULL) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 3 AS l, 8 AS r, 'occupation' AS "left", 'weekend_screen_hours' AS "right", count_if((occupation IS NULL) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 3 AS l, 9 AS r, 'occupation' AS "left", 'sleep_hours' AS "right", count_if((occupation IS NULL) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 3 AS l, 10 AS r, 'occupation' AS "left", 'notifications_per_day' AS "right", count_if((occupation IS NULL) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 11 AS r, 'occupation' AS "left", 'app_opens_per_day' AS "right", count_if((occupation IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 12 AS r, 'occupation' AS "left", 'night_usage_ratio' AS "right", count_if((occupation IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 3 AS l, 13 AS r, 'occupation' AS "left", 'stress_score' AS "right", count_if((occupation IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 14 AS r, 'occupation' AS "left", 'has_parental_controls' AS "right", count_if((occupation IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 3 AS l, 15 AS r, 'occupation' AS "left", 'weekly_data_gb' AS "right", count_if((occupation IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 3 AS l, 16 AS r, 'occupation' AS "left", 'survey_date' AS "right", count_if((occupation IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 4 AS l, 5 AS r, 'device_os' AS "left", 'daily_screen_hours' AS "right", count_if((device_os IS NULL) AND (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS count FROM t
UNION ALL
SELECT 4 AS l, 6 AS r, 'device_os' AS "left", 'social_media_hours' AS "right", count_if((device_os IS NULL) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 4 AS l, 7 AS r, 'device_os' AS "left", 'gaming_hours' AS "right", count_if((device_os IS NULL) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 4 AS l, 8 AS r, 'device_os' AS "left", 'weekend_screen_hours' AS "right", count_if((device_os IS NULL) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 4 AS l, 9 AS r, 'device_os' AS "left", 'sleep_hours' AS "right", count_if((device_os IS NULL) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 4 AS l, 10 AS r, 'device_os' AS "left", 'notifications_per_day' AS "right", count_if((device_os IS NULL) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 4 AS l, 11 AS r, 'device_os' AS "left", 'app_opens_per_day' AS "right", count_if((device_os IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 4 AS l, 12 AS r, 'device_os' AS "left", 'night_usage_ratio' AS "right", count_if((device_os IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 4 AS l, 13 AS r, 'device_os' AS "left", 'stress_score' AS "right", count_if((device_os IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 4 AS l, 14 AS r, 'device_os' AS "left", 'has_parental_controls' AS "right", count_if((device_os IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 4 AS l, 15 AS r, 'device_os' AS "left", 'weekly_data_gb' AS "right", count_if((device_os IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 4 AS l, 16 AS r, 'device_os' AS "left", 'survey_date' AS "right", count_if((device_os IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 5 AS l, 6 AS r, 'daily_screen_hours' AS "left", 'social_media_hours' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (social_media_hours IS NULL OR isnan(social_media_hours))) AS count FROM t
UNION ALL
SELECT 5 AS l, 7 AS r, 'daily_screen_hours' AS "left", 'gaming_hours' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 5 AS l, 8 AS r, 'daily_screen_hours' AS "left", 'weekend_screen_hours' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 5 AS l, 9 AS r, 'daily_screen_hours' AS "left", 'sleep_hours' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 5 AS l, 10 AS r, 'daily_screen_hours' AS "left", 'notifications_per_day' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 5 AS l, 11 AS r, 'daily_screen_hours' AS "left", 'app_opens_per_day' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 5 AS l, 12 AS r, 'daily_screen_hours' AS "left", 'night_usage_ratio' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 5 AS l, 13 AS r, 'daily_screen_hours' AS "left", 'stress_score' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 5 AS l, 14 AS r, 'daily_screen_hours' AS "left", 'has_parental_controls' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 5 AS l, 15 AS r, 'daily_screen_hours' AS "left", 'weekly_data_gb' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 5 AS l, 16 AS r, 'daily_screen_hours' AS "left", 'survey_date' AS "right", count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 6 AS l, 7 AS r, 'social_media_hours' AS "left", 'gaming_hours' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (gaming_hours IS NULL OR isnan(gaming_hours))) AS count FROM t
UNION ALL
SELECT 6 AS l, 8 AS r, 'social_media_hours' AS "left", 'weekend_screen_hours' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 6 AS l, 9 AS r, 'social_media_hours' AS "left", 'sleep_hours' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 6 AS l, 10 AS r, 'social_media_hours' AS "left", 'notifications_per_day' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 6 AS l, 11 AS r, 'social_media_hours' AS "left", 'app_opens_per_day' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 6 AS l, 12 AS r, 'social_media_hours' AS "left", 'night_usage_ratio' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 6 AS l, 13 AS r, 'social_media_hours' AS "left", 'stress_score' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 6 AS l, 14 AS r, 'social_media_hours' AS "left", 'has_parental_controls' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 6 AS l, 15 AS r, 'social_media_hours' AS "left", 'weekly_data_gb' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 6 AS l, 16 AS r, 'social_media_hours' AS "left", 'survey_date' AS "right", count_if((social_media_hours IS NULL OR isnan(social_media_hours)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 7 AS l, 8 AS r, 'gaming_hours' AS "left", 'weekend_screen_hours' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS count FROM t
UNION ALL
SELECT 7 AS l, 9 AS r, 'gaming_hours' AS "left", 'sleep_hours' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 7 AS l, 10 AS r, 'gaming_hours' AS "left", 'notifications_per_day' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 7 AS l, 11 AS r, 'gaming_hours' AS "left", 'app_opens_per_day' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 7 AS l, 12 AS r, 'gaming_hours' AS "left", 'night_usage_ratio' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 7 AS l, 13 AS r, 'gaming_hours' AS "left", 'stress_score' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 7 AS l, 14 AS r, 'gaming_hours' AS "left", 'has_parental_controls' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 7 AS l, 15 AS r, 'gaming_hours' AS "left", 'weekly_data_gb' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 7 AS l, 16 AS r, 'gaming_hours' AS "left", 'survey_date' AS "right", count_if((gaming_hours IS NULL OR isnan(gaming_hours)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 8 AS l, 9 AS r, 'weekend_screen_hours' AS "left", 'sleep_hours' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (sleep_hours IS NULL OR isnan(sleep_hours))) AS count FROM t
UNION ALL
SELECT 8 AS l, 10 AS r, 'weekend_screen_hours' AS "left", 'notifications_per_day' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 8 AS l, 11 AS r, 'weekend_screen_hours' AS "left", 'app_opens_per_day' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 8 AS l, 12 AS r, 'weekend_screen_hours' AS "left", 'night_usage_ratio' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 8 AS l, 13 AS r, 'weekend_screen_hours' AS "left", 'stress_score' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 8 AS l, 14 AS r, 'weekend_screen_hours' AS "left", 'has_parental_controls' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 8 AS l, 15 AS r, 'weekend_screen_hours' AS "left", 'weekly_data_gb' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 8 AS l, 16 AS r, 'weekend_screen_hours' AS "left", 'survey_date' AS "right", count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 9 AS l, 10 AS r, 'sleep_hours' AS "left", 'notifications_per_day' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (notifications_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 9 AS l, 11 AS r, 'sleep_hours' AS "left", 'app_opens_per_day' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 9 AS l, 12 AS r, 'sleep_hours' AS "left", 'night_usage_ratio' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 9 AS l, 13 AS r, 'sleep_hours' AS "left", 'stress_score' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 9 AS l, 14 AS r, 'sleep_hours' AS "left", 'has_parental_controls' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 9 AS l, 15 AS r, 'sleep_hours' AS "left", 'weekly_data_gb' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 9 AS l, 16 AS r, 'sleep_hours' AS "left", 'survey_date' AS "right", count_if((sleep_hours IS NULL OR isnan(sleep_hours)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 10 AS l, 11 AS r, 'notifications_per_day' AS "left", 'app_opens_per_day' AS "right", count_if((notifications_per_day IS NULL) AND (app_opens_per_day IS NULL)) AS count FROM t
UNION ALL
SELECT 10 AS l, 12 AS r, 'notifications_per_day' AS "left", 'night_usage_ratio' AS "right", count_if((notifications_per_day IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 10 AS l, 13 AS r, 'notifications_per_day' AS "left", 'stress_score' AS "right", count_if((notifications_per_day IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 10 AS l, 14 AS r, 'notifications_per_day' AS "left", 'has_parental_controls' AS "right", count_if((notifications_per_day IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 10 AS l, 15 AS r, 'notifications_per_day' AS "left", 'weekly_data_gb' AS "right", count_if((notifications_per_day IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 10 AS l, 16 AS r, 'notifications_per_day' AS "left", 'survey_date' AS "right", count_if((notifications_per_day IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 11 AS l, 12 AS r, 'app_opens_per_day' AS "left", 'night_usage_ratio' AS "right", count_if((app_opens_per_day IS NULL) AND (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS count FROM t
UNION ALL
SELECT 11 AS l, 13 AS r, 'app_opens_per_day' AS "left", 'stress_score' AS "right", count_if((app_opens_per_day IS NULL) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 11 AS l, 14 AS r, 'app_opens_per_day' AS "left", 'has_parental_controls' AS "right", count_if((app_opens_per_day IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 11 AS l, 15 AS r, 'app_opens_per_day' AS "left", 'weekly_data_gb' AS "right", count_if((app_opens_per_day IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 11 AS l, 16 AS r, 'app_opens_per_day' AS "left", 'survey_date' AS "right", count_if((app_opens_per_day IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 12 AS l, 13 AS r, 'night_usage_ratio' AS "left", 'stress_score' AS "right", count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AND (stress_score IS NULL)) AS count FROM t
UNION ALL
SELECT 12 AS l, 14 AS r, 'night_usage_ratio' AS "left", 'has_parental_controls' AS "right", count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 12 AS l, 15 AS r, 'night_usage_ratio' AS "left", 'weekly_data_gb' AS "right", count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 12 AS l, 16 AS r, 'night_usage_ratio' AS "left", 'survey_date' AS "right", count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 13 AS l, 14 AS r, 'stress_score' AS "left", 'has_parental_controls' AS "right", count_if((stress_score IS NULL) AND (has_parental_controls IS NULL)) AS count FROM t
UNION ALL
SELECT 13 AS l, 15 AS r, 'stress_score' AS "left", 'weekly_data_gb' AS "right", count_if((stress_score IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 13 AS l, 16 AS r, 'stress_score' AS "left", 'survey_date' AS "right", count_if((stress_score IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 14 AS l, 15 AS r, 'has_parental_controls' AS "left", 'weekly_data_gb' AS "right", count_if((has_parental_controls IS NULL) AND (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS count FROM t
UNION ALL
SELECT 14 AS l, 16 AS r, 'has_parental_controls' AS "left", 'survey_date' AS "right", count_if((has_parental_controls IS NULL) AND (survey_date IS NULL)) AS count FROM t
UNION ALL
SELECT 15 AS l, 16 AS r, 'weekly_data_gb' AS "left", 'survey_date' AS "right", count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb)) AND (survey_date IS NULL)) AS count FROM t
) WHERE count > 0 ORDER BY count DESC, l, r LIMIT 30
