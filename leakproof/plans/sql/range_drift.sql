WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train),
te AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date FROM survey_test)
SELECT "column", train_min, train_max, test_below_train_min, test_above_train_max FROM (
SELECT 0 AS pos, 'age' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (age IS NULL) THEN age END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(age AS DOUBLE) < mn) FROM te WHERE NOT (age IS NULL)) AS test_below_train_min, (SELECT count_if(CAST(age AS DOUBLE) > mx) FROM te WHERE NOT (age IS NULL)) AS test_above_train_max FROM (SELECT min(CAST(age AS DOUBLE)) AS mn, max(CAST(age AS DOUBLE)) AS mx FROM t WHERE NOT (age IS NULL))
UNION ALL
SELECT 5 AS pos, 'daily_screen_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) THEN daily_screen_hours END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(daily_screen_hours AS DOUBLE) < mn) FROM te WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS test_below_train_min, (SELECT count_if(CAST(daily_screen_hours AS DOUBLE) > mx) FROM te WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours))) AS test_above_train_max FROM (SELECT min(CAST(daily_screen_hours AS DOUBLE)) AS mn, max(CAST(daily_screen_hours AS DOUBLE)) AS mx FROM t WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)))
UNION ALL
SELECT 6 AS pos, 'social_media_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (social_media_hours IS NULL OR isnan(social_media_hours)) THEN social_media_hours END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(social_media_hours AS DOUBLE) < mn) FROM te WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours))) AS test_below_train_min, (SELECT count_if(CAST(social_media_hours AS DOUBLE) > mx) FROM te WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours))) AS test_above_train_max FROM (SELECT min(CAST(social_media_hours AS DOUBLE)) AS mn, max(CAST(social_media_hours AS DOUBLE)) AS mx FROM t WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)))
UNION ALL
SELECT 7 AS pos, 'gaming_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (gaming_hours IS NULL OR isnan(gaming_hours)) THEN gaming_hours END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(gaming_hours AS DOUBLE) < mn) FROM te WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours))) AS test_below_train_min, (SELECT count_if(CAST(gaming_hours AS DOUBLE) > mx) FROM te WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours))) AS test_above_train_max FROM (SELECT min(CAST(gaming_hours AS DOUBLE)) AS mn, max(CAST(gaming_hours AS DOUBLE)) AS mx FROM t WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)))
UNION ALL
SELECT 8 AS pos, 'weekend_screen_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) THEN weekend_screen_hours END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(weekend_screen_hours AS DOUBLE) < mn) FROM te WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS test_below_train_min, (SELECT count_if(CAST(weekend_screen_hours AS DOUBLE) > mx) FROM te WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours))) AS test_above_train_max FROM (SELECT min(CAST(weekend_screen_hours AS DOUBLE)) AS mn, max(CAST(weekend_screen_hours AS DOUBLE)) AS mx FROM t WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)))
UNION ALL
SELECT 9 AS pos, 'sleep_hours' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (sleep_hours IS NULL OR isnan(sleep_hours)) THEN sleep_hours END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(sleep_hours AS DOUBLE) < mn) FROM te WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours))) AS test_below_train_min, (SELECT count_if(CAST(sleep_hours AS DOUBLE) > mx) FROM te WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours))) AS test_above_train_max FROM (SELECT min(CAST(sleep_hours AS DOUBLE)) AS mn, max(CAST(sleep_hours AS DOUBLE)) AS mx FROM t WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)))
UNION ALL
SELECT 10 AS pos, 'notifications_per_day' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (notifications_per_day IS NULL) THEN notifications_per_day END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(notifications_per_day AS DOUBLE) < mn) FROM te WHERE NOT (notifications_per_day IS NULL)) AS test_below_train_min, (SELECT count_if(CAST(notifications_per_day AS DOUBLE) > mx) FROM te WHERE NOT (notifications_per_day IS NULL)) AS test_above_train_max FROM (SELECT min(CAST(notifications_per_day AS DOUBLE)) AS mn, max(CAST(notifications_per_day AS DOUBLE)) AS mx FROM t WHERE NOT (notifications_per_day IS NULL))
UNION ALL
SELECT 11 AS pos, 'app_opens_per_day' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (app_opens_per_day IS NULL) THEN app_opens_per_day END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(app_opens_per_day AS DOUBLE) < mn) FROM te WHERE NOT (app_opens_per_day IS NULL OR isnan(app_opens_per_day))) AS test_below_train_min, (SELECT count_if(CAST(app_opens_per_day AS DOUBLE) > mx) FROM te WHERE NOT (app_opens_per_day IS NULL OR isnan(app_opens_per_day))) AS test_above_train_max FROM (SELECT min(CAST(app_opens_per_day AS DOUBLE)) AS mn, max(CAST(app_opens_per_day AS DOUBLE)) AS mx FROM t WHERE NOT (app_opens_per_day IS NULL))
UNION ALL
SELECT 12 AS pos, 'night_usage_ratio' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) THEN night_usage_ratio END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(night_usage_ratio AS DOUBLE) < mn) FROM te WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS test_below_train_min, (SELECT count_if(CAST(night_usage_ratio AS DOUBLE) > mx) FROM te WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio))) AS test_above_train_max FROM (SELECT min(CAST(night_usage_ratio AS DOUBLE)) AS mn, max(CAST(night_usage_ratio AS DOUBLE)) AS mx FROM t WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)))
UNION ALL
SELECT 13 AS pos, 'stress_score' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (stress_score IS NULL) THEN stress_score END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(stress_score AS DOUBLE) < mn) FROM te WHERE NOT (stress_score IS NULL)) AS test_below_train_min, (SELECT count_if(CAST(stress_score AS DOUBLE) > mx) FROM te WHERE NOT (stress_score IS NULL)) AS test_above_train_max FROM (SELECT min(CAST(stress_score AS DOUBLE)) AS mn, max(CAST(stress_score AS DOUBLE)) AS mx FROM t WHERE NOT (stress_score IS NULL))
UNION ALL
SELECT 15 AS pos, 'weekly_data_gb' AS "column", (SELECT count(DISTINCT CASE WHEN NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) THEN weekly_data_gb END) FROM t) AS d, mn AS train_min, mx AS train_max, (SELECT count_if(CAST(weekly_data_gb AS DOUBLE) < mn) FROM te WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS test_below_train_min, (SELECT count_if(CAST(weekly_data_gb AS DOUBLE) > mx) FROM te WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb))) AS test_above_train_max FROM (SELECT min(CAST(weekly_data_gb AS DOUBLE)) AS mn, max(CAST(weekly_data_gb AS DOUBLE)) AS mx FROM t WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)))
) WHERE d > 20 ORDER BY pos
