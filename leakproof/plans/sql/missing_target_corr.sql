WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
, m AS (SELECT CAST(CAST((age IS NULL) AS INTEGER) + CAST((gender IS NULL) AS INTEGER) + CAST((home_region IS NULL) AS INTEGER) + CAST((occupation IS NULL) AS INTEGER) + CAST((device_os IS NULL) AS INTEGER) + CAST((daily_screen_hours IS NULL OR isnan(daily_screen_hours)) AS INTEGER) + CAST((social_media_hours IS NULL OR isnan(social_media_hours)) AS INTEGER) + CAST((gaming_hours IS NULL OR isnan(gaming_hours)) AS INTEGER) + CAST((weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) AS INTEGER) + CAST((sleep_hours IS NULL OR isnan(sleep_hours)) AS INTEGER) + CAST((notifications_per_day IS NULL) AS INTEGER) + CAST((app_opens_per_day IS NULL) AS INTEGER) + CAST((night_usage_ratio IS NULL OR isnan(night_usage_ratio)) AS INTEGER) + CAST((stress_score IS NULL) AS INTEGER) + CAST((has_parental_controls IS NULL) AS INTEGER) + CAST((weekly_data_gb IS NULL OR isnan(weekly_data_gb)) AS INTEGER) + CAST((survey_date IS NULL) AS INTEGER) AS DOUBLE) AS m, CAST(addicted_label AS DOUBLE) AS y FROM t)
SELECT CASE WHEN stddev_samp(m) > 0 AND stddev_samp(y) > 0 THEN covar_samp(m, y) / (stddev_samp(m) * stddev_samp(y)) END AS correlation FROM m
