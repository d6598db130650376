WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", iqr_outlier_count FROM (
SELECT 0 AS pos, 'id' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(id AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(id AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 1 AS pos, 'age' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(age AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(age AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(age AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 2 AS pos, 'gender' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 3 AS pos, 'home_region' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 4 AS pos, 'occupation' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 5 AS pos, 'device_os' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 6 AS pos, 'daily_screen_hours' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(daily_screen_hours) AND abs(daily_screen_hours) != 'inf'::DOUBLE THEN daily_screen_hours END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 7 AS pos, 'social_media_hours' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(social_media_hours) AND abs(social_media_hours) != 'inf'::DOUBLE THEN social_media_hours END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 8 AS pos, 'gaming_hours' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(gaming_hours) AND abs(gaming_hours) != 'inf'::DOUBLE THEN gaming_hours END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 9 AS pos, 'weekend_screen_hours' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(weekend_screen_hours) AND abs(weekend_screen_hours) != 'inf'::DOUBLE THEN weekend_screen_hours END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 10 AS pos, 'sleep_hours' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(sleep_hours) AND abs(sleep_hours) != 'inf'::DOUBLE THEN sleep_hours END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 11 AS pos, 'notifications_per_day' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(notifications_per_day AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(notifications_per_day AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(notifications_per_day AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 12 AS pos, 'app_opens_per_day' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(app_opens_per_day AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(app_opens_per_day AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(app_opens_per_day AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 13 AS pos, 'night_usage_ratio' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(night_usage_ratio) AND abs(night_usage_ratio) != 'inf'::DOUBLE THEN night_usage_ratio END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 14 AS pos, 'stress_score' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(stress_score AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(stress_score AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(stress_score AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 15 AS pos, 'has_parental_controls' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 16 AS pos, 'weekly_data_gb' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END AS x FROM t), (SELECT quantile_cont(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END, 0.25) AS q25, quantile_cont(CASE WHEN NOT isnan(weekly_data_gb) AND abs(weekly_data_gb) != 'inf'::DOUBLE THEN weekly_data_gb END, 0.75) AS q75 FROM t)) AS iqr_outlier_count
UNION ALL
SELECT 17 AS pos, 'survey_date' AS "column", 0 AS iqr_outlier_count
UNION ALL
SELECT 18 AS pos, 'addicted_label' AS "column", (SELECT count_if(x < q25 - 3 * (q75 - q25) OR x > q75 + 3 * (q75 - q25)) FROM (SELECT CAST(addicted_label AS DOUBLE) AS x FROM t), (SELECT quantile_cont(CAST(addicted_label AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(addicted_label AS DOUBLE), 0.75) AS q75 FROM t)) AS iqr_outlier_count
) ORDER BY pos
