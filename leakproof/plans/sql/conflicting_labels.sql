WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
, g AS (SELECT count(*) AS n, count(DISTINCT y) AS k FROM (SELECT age AS age, gender AS gender, home_region AS home_region, occupation AS occupation, device_os AS device_os, CASE WHEN isnan(CAST(daily_screen_hours AS DOUBLE)) THEN NULL ELSE CAST(daily_screen_hours AS DOUBLE) END AS daily_screen_hours, CASE WHEN isnan(CAST(social_media_hours AS DOUBLE)) THEN NULL ELSE CAST(social_media_hours AS DOUBLE) END AS social_media_hours, CASE WHEN isnan(CAST(gaming_hours AS DOUBLE)) THEN NULL ELSE CAST(gaming_hours AS DOUBLE) END AS gaming_hours, CASE WHEN isnan(CAST(weekend_screen_hours AS DOUBLE)) THEN NULL ELSE CAST(weekend_screen_hours AS DOUBLE) END AS weekend_screen_hours, CASE WHEN isnan(CAST(sleep_hours AS DOUBLE)) THEN NULL ELSE CAST(sleep_hours AS DOUBLE) END AS sleep_hours, notifications_per_day AS notifications_per_day, app_opens_per_day AS app_opens_per_day, CASE WHEN isnan(CAST(night_usage_ratio AS DOUBLE)) THEN NULL ELSE CAST(night_usage_ratio AS DOUBLE) END AS night_usage_ratio, stress_score AS stress_score, has_parental_controls AS has_parental_controls, CASE WHEN isnan(CAST(weekly_data_gb AS DOUBLE)) THEN NULL ELSE CAST(weekly_data_gb AS DOUBLE) END AS weekly_data_gb, survey_date AS survey_date, addicted_label AS y FROM t) GROUP BY age, gender, home_region, occupation, device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, weekly_data_gb, survey_date)
SELECT count_if(k > 1) AS conflicting_label_group_count, coalesce(sum(CASE WHEN k > 1 THEN n END), 0) AS conflicting_rows FROM g
