WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", min, max, mean, std, skew, negative_count, infinite_count FROM (
SELECT 0 AS pos, 'id' AS "column", min(CAST(id AS DOUBLE)) AS min, max(CAST(id AS DOUBLE)) AS max, avg(CAST(id AS DOUBLE)) AS mean, stddev_samp(CAST(id AS DOUBLE)) AS std, CASE WHEN count(CAST(id AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(id AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(id AS DOUBLE)) END AS skew, count_if(CAST(id AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
UNION ALL
SELECT 1 AS pos, 'age' AS "column", min(CAST(age AS DOUBLE)) AS min, max(CAST(age AS DOUBLE)) AS max, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, CASE WHEN count(CAST(age AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(age AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(age AS DOUBLE)) END AS skew, count_if(CAST(age AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
UNION ALL
SELECT 2 AS pos, 'gender' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 3 AS pos, 'home_region' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 4 AS pos, 'occupation' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 5 AS pos, 'device_os' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 6 AS pos, 'daily_screen_hours' AS "column", min(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) AS min, max(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) AS max, avg(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) AS mean, stddev_samp(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) AS std, CASE WHEN count(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END) END AS skew, count_if(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END < 0) AS negative_count, count_if(abs(daily_screen_hours) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 7 AS pos, 'social_media_hours' AS "column", min(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) AS min, max(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) AS max, avg(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) AS mean, stddev_samp(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) AS std, CASE WHEN count(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END) END AS skew, count_if(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END < 0) AS negative_count, count_if(abs(social_media_hours) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 8 AS pos, 'gaming_hours' AS "column", min(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) AS min, max(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) AS max, avg(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) AS mean, stddev_samp(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) AS std, CASE WHEN count(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END) END AS skew, count_if(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END < 0) AS negative_count, count_if(abs(gaming_hours) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 9 AS pos, 'weekend_screen_hours' AS "column", min(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) AS min, max(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) AS max, avg(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) AS mean, stddev_samp(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) AS std, CASE WHEN count(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END) END AS skew, count_if(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END < 0) AS negative_count, count_if(abs(weekend_screen_hours) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 10 AS pos, 'sleep_hours' AS "column", min(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) AS min, max(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) AS max, avg(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) AS mean, stddev_samp(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) AS std, CASE WHEN count(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END) END AS skew, count_if(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END < 0) AS negative_count, count_if(abs(sleep_hours) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 11 AS pos, 'notifications_per_day' AS "column", min(CAST(notifications_per_day AS DOUBLE)) AS min, max(CAST(notifications_per_day AS DOUBLE)) AS max, avg(CAST(notifications_per_day AS DOUBLE)) AS mean, stddev_samp(CAST(notifications_per_day AS DOUBLE)) AS std, CASE WHEN count(CAST(notifications_per_day AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(notifications_per_day AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(notifications_per_day AS DOUBLE)) END AS skew, count_if(CAST(notifications_per_day AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
UNION ALL
SELECT 12 AS pos, 'app_opens_per_day' AS "column", min(CAST(app_opens_per_day AS DOUBLE)) AS min, max(CAST(app_opens_per_day AS DOUBLE)) AS max, avg(CAST(app_opens_per_day AS DOUBLE)) AS mean, stddev_samp(CAST(app_opens_per_day AS DOUBLE)) AS std, CASE WHEN count(CAST(app_opens_per_day AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(app_opens_per_day AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(app_opens_per_day AS DOUBLE)) END AS skew, count_if(CAST(app_opens_per_day AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
UNION ALL
SELECT 13 AS pos, 'night_usage_ratio' AS "column", min(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) AS min, max(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) AS max, avg(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) AS mean, stddev_samp(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) AS std, CASE WHEN count(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END) END AS skew, count_if(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END < 0) AS negative_count, count_if(abs(night_usage_ratio) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 14 AS pos, 'stress_score' AS "column", min(CAST(stress_score AS DOUBLE)) AS min, max(CAST(stress_score AS DOUBLE)) AS max, avg(CAST(stress_score AS DOUBLE)) AS mean, stddev_samp(CAST(stress_score AS DOUBLE)) AS std, CASE WHEN count(CAST(stress_score AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(stress_score AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(stress_score AS DOUBLE)) END AS skew, count_if(CAST(stress_score AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
UNION ALL
SELECT 15 AS pos, 'has_parental_controls' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 16 AS pos, 'weekly_data_gb' AS "column", min(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) AS min, max(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) AS max, avg(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) AS mean, stddev_samp(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) AS std, CASE WHEN count(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) < 3 THEN NULL WHEN stddev_pop(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) = 0 THEN 0 ELSE skewness(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END) END AS skew, count_if(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END < 0) AS negative_count, count_if(abs(weekly_data_gb) = 'inf'::DOUBLE) AS infinite_count FROM t
UNION ALL
SELECT 17 AS pos, 'survey_date' AS "column", NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 0, 0
UNION ALL
SELECT 18 AS pos, 'addicted_label' AS "column", min(CAST(addicted_label AS DOUBLE)) AS min, max(CAST(addicted_label AS DOUBLE)) AS max, avg(CAST(addicted_label AS DOUBLE)) AS mean, stddev_samp(CAST(addicted_label AS DOUBLE)) AS std, CASE WHEN count(CAST(addicted_label AS DOUBLE)) < 3 THEN NULL WHEN stddev_pop(CAST(addicted_label AS DOUBLE)) = 0 THEN 0 ELSE skewness(CAST(addicted_label AS DOUBLE)) END AS skew, count_if(CAST(addicted_label AS DOUBLE) < 0) AS negative_count, 0 AS infinite_count FROM t
) ORDER BY pos
