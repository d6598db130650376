WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
, p AS (SELECT CASE WHEN concat_ws('|', CASE WHEN (age IS NULL) THEN 'age' END, CASE WHEN (gender IS NULL) THEN 'gender' END, CASE WHEN (home_region IS NULL) THEN 'home_region' END, CASE WHEN (occupation IS NULL) THEN 'occupation' END, CASE WHEN (device_os IS NULL) THEN 'device_os' END, CASE WHEN (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN 'daily_screen_hours' END, CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 'social_media_hours' END, CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 'gaming_hours' END, CASE WHEN (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN 'weekend_screen_hours' END, CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 'sleep_hours' END, CASE WHEN (notifications_per_day IS NULL) THEN 'notifications_per_day' END, CASE WHEN (app_opens_per_day IS NULL) THEN 'app_opens_per_day' END, CASE WHEN (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN 'night_usage_ratio' END, CASE WHEN (stress_score IS NULL) THEN 'stress_score' END, CASE WHEN (has_parental_controls IS NULL) THEN 'has_parental_controls' END, CASE WHEN (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN 'weekly_data_gb' END, CASE WHEN (survey_date IS NULL) THEN 'survey_date' END) = '' THEN '<none>' ELSE concat_ws('|', CASE WHEN (age IS NULL) THEN 'age' END, CASE WHEN (gender IS NULL) THEN 'gender' END, CASE WHEN (home_region IS NULL) THEN 'home_region' END, CASE WHEN (occupation IS NULL) THEN 'occupation' END, CASE WHEN (device_os IS NULL) THEN 'device_os' END, CASE WHEN (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN 'daily_screen_hours' END, CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 'social_media_hours' END, CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 'gaming_hours' END, CASE WHEN (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN 'weekend_screen_hours' END, CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 'sleep_hours' END, CASE WHEN (notifications_per_day IS NULL) THEN 'notifications_per_day' END, CASE WHEN (app_opens_per_day IS NULL) THEN 'app_opens_per_day' END, CASE WHEN (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN 'night_usage_ratio' END, CASE WHEN (stress_score IS NULL) THEN 'stress_score' END, CASE WHEN (has_parental_controls IS NULL) THEN 'has_parental_controls' END, CASE WHEN (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN 'weekly_data_gb' END, CASE WHEN (survey_date IS NULL) THEN 'survey_date' END) END AS pattern FROM t),
c AS (SELECT pattern, count(*) AS count FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, pattern ASC) AS INTEGER) AS rank, pattern, count, count / (SELECT count(*) FROM t) AS rate FROM c ORDER BY count DESC, pattern ASC LIMIT 20
