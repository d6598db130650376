WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", suspected_constant, suspected_id, suspected_categorical FROM (
SELECT 0 AS pos, 'id' AS "column", count(DISTINCT CASE WHEN NOT (id IS NULL) THEN id END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (id IS NULL) THEN id END) / nullif((count(*) - count_if((id IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (id IS NULL) THEN id END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 1 AS pos, 'age' AS "column", count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) / nullif((count(*) - count_if((age IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 2 AS pos, 'gender' AS "column", count(DISTINCT CASE WHEN NOT (gender IS NULL) THEN gender END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (gender IS NULL) THEN gender END) / nullif((count(*) - count_if((gender IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 3 AS pos, 'home_region' AS "column", count(DISTINCT CASE WHEN NOT (home_region IS NULL) THEN home_region END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (home_region IS NULL) THEN home_region END) / nullif((count(*) - count_if((home_region IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 4 AS pos, 'occupation' AS "column", count(DISTINCT CASE WHEN NOT (occupation IS NULL) THEN occupation END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (occupation IS NULL) THEN occupation END) / nullif((count(*) - count_if((occupation IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 5 AS pos, 'device_os' AS "column", count(DISTINCT CASE WHEN NOT (device_os IS NULL) THEN device_os END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (device_os IS NULL) THEN device_os END) / nullif((count(*) - count_if((device_os IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 6 AS pos, 'daily_screen_hours' AS "column", count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) / nullif((count(*) - count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 7 AS pos, 'social_media_hours' AS "column", count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) / nullif((count(*) - count_if((social_media_hours IS NULL OR isnan(social_media_hours)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 8 AS pos, 'gaming_hours' AS "column", count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) / nullif((count(*) - count_if((gaming_hours IS NULL OR isnan(gaming_hours)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 9 AS pos, 'weekend_screen_hours' AS "column", count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) / nullif((count(*) - count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 10 AS pos, 'sleep_hours' AS "column", count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) / nullif((count(*) - count_if((sleep_hours IS NULL OR isnan(sleep_hours)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 11 AS pos, 'notifications_per_day' AS "column", count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) / nullif((count(*) - count_if((notifications_per_day IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 12 AS pos, 'app_opens_per_day' AS "column", count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) / nullif((count(*) - count_if((app_opens_per_day IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 13 AS pos, 'night_usage_ratio' AS "column", count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) / nullif((count(*) - count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 14 AS pos, 'stress_score' AS "column", count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) / nullif((count(*) - count_if((stress_score IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 15 AS pos, 'has_parental_controls' AS "column", count(DISTINCT CASE WHEN NOT (has_parental_controls IS NULL) THEN has_parental_controls END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (has_parental_controls IS NULL) THEN has_parental_controls END) / nullif((count(*) - count_if((has_parental_controls IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 16 AS pos, 'weekly_data_gb' AS "column", count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) / nullif((count(*) - count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb)))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) <= 50 AS suspected_categorical FROM t
UNION ALL
SELECT 17 AS pos, 'survey_date' AS "column", count(DISTINCT CASE WHEN NOT (survey_date IS NULL) THEN survey_date END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (survey_date IS NULL) THEN survey_date END) / nullif((count(*) - count_if((survey_date IS NULL))), 0), 0) >= 0.98 AS suspected_id, TRUE AS suspected_categorical FROM t
UNION ALL
SELECT 18 AS pos, 'addicted_label' AS "column", count(DISTINCT CASE WHEN NOT (addicted_label IS NULL) THEN addicted_label END) <= 1 AS suspected_constant, coalesce(count(DISTINCT CASE WHEN NOT (addicted_label IS NULL) THEN addicted_label END) / nullif((count(*) - count_if((addicted_label IS NULL))), 0), 0) >= 0.98 AS suspected_id, count(DISTINCT CASE WHEN NOT (addicted_label IS NULL) THEN addicted_label END) <= 50 AS suspected_categorical FROM t
) ORDER BY pos
