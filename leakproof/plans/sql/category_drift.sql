WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train),
te AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date FROM survey_test)
SELECT "column", train_only_category_count, test_only_category_count FROM (
SELECT 0 AS pos, 'age' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(age AS DOUBLE) AS v FROM t WHERE NOT (age IS NULL) EXCEPT SELECT DISTINCT CAST(age AS DOUBLE) AS v FROM te WHERE NOT (age IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(age AS DOUBLE) AS v FROM te WHERE NOT (age IS NULL) EXCEPT SELECT DISTINCT CAST(age AS DOUBLE) AS v FROM t WHERE NOT (age IS NULL))) AS test_only_category_count
UNION ALL
SELECT 1 AS pos, 'gender' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT gender AS v FROM t WHERE NOT (gender IS NULL) EXCEPT SELECT DISTINCT gender AS v FROM te WHERE NOT (gender IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT gender AS v FROM te WHERE NOT (gender IS NULL) EXCEPT SELECT DISTINCT gender AS v FROM t WHERE NOT (gender IS NULL))) AS test_only_category_count
UNION ALL
SELECT 2 AS pos, 'home_region' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT home_region AS v FROM t WHERE NOT (home_region IS NULL) EXCEPT SELECT DISTINCT home_region AS v FROM te WHERE NOT (home_region IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT home_region AS v FROM te WHERE NOT (home_region IS NULL) EXCEPT SELECT DISTINCT home_region AS v FROM t WHERE NOT (home_region IS NULL))) AS test_only_category_count
UNION ALL
SELECT 3 AS pos, 'occupation' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT occupation AS v FROM t WHERE NOT (occupation IS NULL) EXCEPT SELECT DISTINCT occupation AS v FROM te WHERE NOT (occupation IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT occupation AS v FROM te WHERE NOT (occupation IS NULL) EXCEPT SELECT DISTINCT occupation AS v FROM t WHERE NOT (occupation IS NULL))) AS test_only_category_count
UNION ALL
SELECT 4 AS pos, 'device_os' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT device_os AS v FROM t WHERE NOT (device_os IS NULL) EXCEPT SELECT DISTINCT device_os AS v FROM te WHERE NOT (device_os IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT device_os AS v FROM te WHERE NOT (device_os IS NULL) EXCEPT SELECT DISTINCT device_os AS v FROM t WHERE NOT (device_os IS NULL))) AS test_only_category_count
UNION ALL
SELECT 5 AS pos, 'daily_screen_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(daily_screen_hours AS DOUBLE) AS v FROM t WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) EXCEPT SELECT DISTINCT CAST(daily_screen_hours AS DOUBLE) AS v FROM te WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(daily_screen_hours AS DOUBLE) AS v FROM te WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) EXCEPT SELECT DISTINCT CAST(daily_screen_hours AS DOUBLE) AS v FROM t WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)))) AS test_only_category_count
UNION ALL
SELECT 6 AS pos, 'social_media_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(social_media_hours AS DOUBLE) AS v FROM t WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)) EXCEPT SELECT DISTINCT CAST(social_media_hours AS DOUBLE) AS v FROM te WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(social_media_hours AS DOUBLE) AS v FROM te WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)) EXCEPT SELECT DISTINCT CAST(social_media_hours AS DOUBLE) AS v FROM t WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)))) AS test_only_category_count
UNION ALL
SELECT 7 AS pos, 'gaming_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(gaming_hours AS DOUBLE) AS v FROM t WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)) EXCEPT SELECT DISTINCT CAST(gaming_hours AS DOUBLE) AS v FROM te WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(gaming_hours AS DOUBLE) AS v FROM te WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)) EXCEPT SELECT DISTINCT CAST(gaming_hours AS DOUBLE) AS v FROM t WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)))) AS test_only_category_count
UNION ALL
SELECT 8 AS pos, 'weekend_screen_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(weekend_screen_hours AS DOUBLE) AS v FROM t WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) EXCEPT SELECT DISTINCT CAST(weekend_screen_hours AS DOUBLE) AS v FROM te WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(weekend_screen_hours AS DOUBLE) AS v FROM te WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) EXCEPT SELECT DISTINCT CAST(weekend_screen_hours AS DOUBLE) AS v FROM t WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)))) AS test_only_category_count
UNION ALL
SELECT 9 AS pos, 'sleep_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(sleep_hours AS DOUBLE) AS v FROM t WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)) EXCEPT SELECT DISTINCT CAST(sleep_hours AS DOUBLE) AS v FROM te WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(sleep_hours AS DOUBLE) AS v FROM te WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)) EXCEPT SELECT DISTINCT CAST(sleep_hours AS DOUBLE) AS v FROM t WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)))) AS test_only_category_count
UNION ALL
SELECT 10 AS pos, 'notifications_per_day' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(notifications_per_day AS DOUBLE) AS v FROM t WHERE NOT (notifications_per_day IS NULL) EXCEPT SELECT DISTINCT CAST(notifications_per_day AS DOUBLE) AS v FROM te WHERE NOT (notifications_per_day IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(notifications_per_day AS DOUBLE) AS v FROM te WHERE NOT (notifications_per_day IS NULL) EXCEPT SELECT DISTINCT CAST(notifications_per_day AS DOUBLE) AS v FROM t WHERE NOT (notifications_per_day IS NULL))) AS test_only_category_count
UNION ALL
SELECT 11 AS pos, 'app_opens_per_day' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(app_opens_per_day AS DOUBLE) AS v FROM t WHERE NOT (app_opens_per_day IS NULL) EXCEPT SELECT DISTINCT CAST(app_opens_per_day AS DOUBLE) AS v FROM te WHERE NOT (app_opens_per_day IS NULL OR isnan(app_opens_per_day)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(app_opens_per_day AS DOUBLE) AS v FROM te WHERE NOT (app_opens_per_day IS NULL OR isnan(app_opens_per_day)) EXCEPT SELECT DISTINCT CAST(app_opens_per_day AS DOUBLE) AS v FROM t WHERE NOT (app_opens_per_day IS NULL))) AS test_only_category_count
UNION ALL
SELECT 12 AS pos, 'night_usage_ratio' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(night_usage_ratio AS DOUBLE) AS v FROM t WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) EXCEPT SELECT DISTINCT CAST(night_usage_ratio AS DOUBLE) AS v FROM te WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(night_usage_ratio AS DOUBLE) AS v FROM te WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) EXCEPT SELECT DISTINCT CAST(night_usage_ratio AS DOUBLE) AS v FROM t WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)))) AS test_only_category_count
UNION ALL
SELECT 13 AS pos, 'stress_score' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(stress_score AS DOUBLE) AS v FROM t WHERE NOT (stress_score IS NULL) EXCEPT SELECT DISTINCT CAST(stress_score AS DOUBLE) AS v FROM te WHERE NOT (stress_score IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(stress_score AS DOUBLE) AS v FROM te WHERE NOT (stress_score IS NULL) EXCEPT SELECT DISTINCT CAST(stress_score AS DOUBLE) AS v FROM t WHERE NOT (stress_score IS NULL))) AS test_only_category_count
UNION ALL
SELECT 14 AS pos, 'has_parental_controls' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT has_parental_controls AS v FROM t WHERE NOT (has_parental_controls IS NULL) EXCEPT SELECT DISTINCT has_parental_controls AS v FROM te WHERE NOT (has_parental_controls IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT has_parental_controls AS v FROM te WHERE NOT (has_parental_controls IS NULL) EXCEPT SELECT DISTINCT has_parental_controls AS v FROM t WHERE NOT (has_parental_controls IS NULL))) AS test_only_category_count
UNION ALL
SELECT 15 AS pos, 'weekly_data_gb' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) FROM t) > 20 AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT CAST(weekly_data_gb AS DOUBLE) AS v FROM t WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) EXCEPT SELECT DISTINCT CAST(weekly_data_gb AS DOUBLE) AS v FROM te WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT CAST(weekly_data_gb AS DOUBLE) AS v FROM te WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) EXCEPT SELECT DISTINCT CAST(weekly_data_gb AS DOUBLE) AS v FROM t WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)))) AS test_only_category_count
UNION ALL
SELECT 16 AS pos, 'survey_date' AS "column", FALSE AS numeric_branch, (SELECT count(*) FROM (SELECT DISTINCT survey_date AS v FROM t WHERE NOT (survey_date IS NULL) EXCEPT SELECT DISTINCT survey_date AS v FROM te WHERE NOT (survey_date IS NULL))) AS train_only_category_count, (SELECT count(*) FROM (SELECT DISTINCT survey_date AS v FROM te WHERE NOT (survey_date IS NULL) EXCEPT SELECT DISTINCT survey_date AS v FROM t WHERE NOT (survey_date IS NULL))) AS test_only_category_count
) WHERE NOT numeric_branch ORDER BY pos
