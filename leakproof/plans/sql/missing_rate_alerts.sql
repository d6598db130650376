WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train),
te AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date FROM survey_test)
, r AS (SELECT * FROM (
SELECT 0 AS pos, 'age' AS "column", (SELECT count_if((age IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((age IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((age IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((age IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 1 AS pos, 'gender' AS "column", (SELECT count_if((gender IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((gender IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((gender IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((gender IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 2 AS pos, 'home_region' AS "column", (SELECT count_if((home_region IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((home_region IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((home_region IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((home_region IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 3 AS pos, 'occupation' AS "column", (SELECT count_if((occupation IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((occupation IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((occupation IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((occupation IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 4 AS pos, 'device_os' AS "column", (SELECT count_if((device_os IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((device_os IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((device_os IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((device_os IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 5 AS pos, 'daily_screen_hours' AS "column", (SELECT count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours))) FROM t) AS train_missing_count, (SELECT count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours))) FROM te) AS test_missing_count, (SELECT count_if((daily_screen_hours IS NULL OR isnan(daily_screen_hours))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 6 AS pos, 'social_media_hours' AS "column", (SELECT count_if((social_media_hours IS NULL OR isnan(social_media_hours))) FROM t) AS train_missing_count, (SELECT count_if((social_media_hours IS NULL OR isnan(social_media_hours))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((social_media_hours IS NULL OR isnan(social_media_hours))) FROM te) AS test_missing_count, (SELECT count_if((social_media_hours IS NULL OR isnan(social_media_hours))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 7 AS pos, 'gaming_hours' AS "column", (SELECT count_if((gaming_hours IS NULL OR isnan(gaming_hours))) FROM t) AS train_missing_count, (SELECT count_if((gaming_hours IS NULL OR isnan(gaming_hours))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((gaming_hours IS NULL OR isnan(gaming_hours))) FROM te) AS test_missing_count, (SELECT count_if((gaming_hours IS NULL OR isnan(gaming_hours))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 8 AS pos, 'weekend_screen_hours' AS "column", (SELECT count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) FROM t) AS train_missing_count, (SELECT count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) FROM te) AS test_missing_count, (SELECT count_if((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 9 AS pos, 'sleep_hours' AS "column", (SELECT count_if((sleep_hours IS NULL OR isnan(sleep_hours))) FROM t) AS train_missing_count, (SELECT count_if((sleep_hours IS NULL OR isnan(sleep_hours))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((sleep_hours IS NULL OR isnan(sleep_hours))) FROM te) AS test_missing_count, (SELECT count_if((sleep_hours IS NULL OR isnan(sleep_hours))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 10 AS pos, 'notifications_per_day' AS "column", (SELECT count_if((notifications_per_day IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((notifications_per_day IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((notifications_per_day IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((notifications_per_day IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 11 AS pos, 'app_opens_per_day' AS "column", (SELECT count_if((app_opens_per_day IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((app_opens_per_day IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((app_opens_per_day IS NULL OR isnan(app_opens_per_day))) FROM te) AS test_missing_count, (SELECT count_if((app_opens_per_day IS NULL OR isnan(app_opens_per_day))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 12 AS pos, 'night_usage_ratio' AS "column", (SELECT count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio))) FROM t) AS train_missing_count, (SELECT count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio))) FROM te) AS test_missing_count, (SELECT count_if((night_usage_ratio IS NULL OR isnan(night_usage_ratio))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 13 AS pos, 'stress_score' AS "column", (SELECT count_if((stress_score IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((stress_score IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((stress_score IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((stress_score IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 14 AS pos, 'has_parental_controls' AS "column", (SELECT count_if((has_parental_controls IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((has_parental_controls IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((has_parental_controls IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((has_parental_controls IS NULL)) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 15 AS pos, 'weekly_data_gb' AS "column", (SELECT count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb))) FROM t) AS train_missing_count, (SELECT count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb))) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb))) FROM te) AS test_missing_count, (SELECT count_if((weekly_data_gb IS NULL OR isnan(weekly_data_gb))) / count(*) FROM te) AS test_missing_rate
UNION ALL
SELECT 16 AS pos, 'survey_date' AS "column", (SELECT count_if((survey_date IS NULL)) FROM t) AS train_missing_count, (SELECT count_if((survey_date IS NULL)) / count(*) FROM t) AS train_missing_rate, (SELECT count_if((survey_date IS NULL)) FROM te) AS test_missing_count, (SELECT count_if((survey_date IS NULL)) / count(*) FROM te) AS test_missing_rate
))
SELECT "column", train_missing_rate, test_missing_rate, test_missing_rate - train_missing_rate AS difference FROM r WHERE abs(test_missing_rate - train_missing_rate) > 0.05 ORDER BY pos
