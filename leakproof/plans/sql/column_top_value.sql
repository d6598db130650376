WITH t AS (SELECT id, age, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender, CASE WHEN home_region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE home_region END AS home_region, CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation, CASE WHEN device_os IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE device_os END AS device_os, daily_screen_hours, social_media_hours, gaming_hours, weekend_screen_hours, sleep_hours, notifications_per_day, app_opens_per_day, night_usage_ratio, stress_score, has_parental_controls, TRY_CAST(CASE WHEN weekly_data_gb IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE weekly_data_gb END AS DOUBLE) AS weekly_data_gb, CASE WHEN survey_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE survey_date END AS survey_date, addicted_label FROM survey_train)
SELECT "column", top_value, top_frequency FROM (
SELECT 0 AS pos, 'id' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT id AS v, count(*) AS n FROM t WHERE NOT (id IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (id IS NULL) GROUP BY id)), 0) AS top_frequency
UNION ALL
SELECT 1 AS pos, 'age' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT age AS v, count(*) AS n FROM t WHERE NOT (age IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (age IS NULL) GROUP BY age)), 0) AS top_frequency
UNION ALL
SELECT 2 AS pos, 'gender' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT gender AS v, count(*) AS n FROM t WHERE NOT (gender IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (gender IS NULL) GROUP BY gender)), 0) AS top_frequency
UNION ALL
SELECT 3 AS pos, 'home_region' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT home_region AS v, count(*) AS n FROM t WHERE NOT (home_region IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (home_region IS NULL) GROUP BY home_region)), 0) AS top_frequency
UNION ALL
SELECT 4 AS pos, 'occupation' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT occupation AS v, count(*) AS n FROM t WHERE NOT (occupation IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (occupation IS NULL) GROUP BY occupation)), 0) AS top_frequency
UNION ALL
SELECT 5 AS pos, 'device_os' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT device_os AS v, count(*) AS n FROM t WHERE NOT (device_os IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (device_os IS NULL) GROUP BY device_os)), 0) AS top_frequency
UNION ALL
SELECT 6 AS pos, 'daily_screen_hours' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT daily_screen_hours AS v, count(*) AS n FROM t WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (daily_screen_hours IS NULL OR isnan(daily_screen_hours)) GROUP BY daily_screen_hours)), 0) AS top_frequency
UNION ALL
SELECT 7 AS pos, 'social_media_hours' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT social_media_hours AS v, count(*) AS n FROM t WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (social_media_hours IS NULL OR isnan(social_media_hours)) GROUP BY social_media_hours)), 0) AS top_frequency
UNION ALL
SELECT 8 AS pos, 'gaming_hours' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT gaming_hours AS v, count(*) AS n FROM t WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (gaming_hours IS NULL OR isnan(gaming_hours)) GROUP BY gaming_hours)), 0) AS top_frequency
UNION ALL
SELECT 9 AS pos, 'weekend_screen_hours' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT weekend_screen_hours AS v, count(*) AS n FROM t WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (weekend_screen_hours IS NULL OR isnan(weekend_screen_hours)) GROUP BY weekend_screen_hours)), 0) AS top_frequency
UNION ALL
SELECT 10 AS pos, 'sleep_hours' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT sleep_hours AS v, count(*) AS n FROM t WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (sleep_hours IS NULL OR isnan(sleep_hours)) GROUP BY sleep_hours)), 0) AS top_frequency
UNION ALL
SELECT 11 AS pos, 'notifications_per_day' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT notifications_per_day AS v, count(*) AS n FROM t WHERE NOT (notifications_per_day IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (notifications_per_day IS NULL) GROUP BY notifications_per_day)), 0) AS top_frequency
UNION ALL
SELECT 12 AS pos, 'app_opens_per_day' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT app_opens_per_day AS v, count(*) AS n FROM t WHERE NOT (app_opens_per_day IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (app_opens_per_day IS NULL) GROUP BY app_opens_per_day)), 0) AS top_frequency
UNION ALL
SELECT 13 AS pos, 'night_usage_ratio' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT night_usage_ratio AS v, count(*) AS n FROM t WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (night_usage_ratio IS NULL OR isnan(night_usage_ratio)) GROUP BY night_usage_ratio)), 0) AS top_frequency
UNION ALL
SELECT 14 AS pos, 'stress_score' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT stress_score AS v, count(*) AS n FROM t WHERE NOT (stress_score IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (stress_score IS NULL) GROUP BY stress_score)), 0) AS top_frequency
UNION ALL
SELECT 15 AS pos, 'has_parental_controls' AS "column", (SELECT CASE WHEN v THEN 'True' ELSE 'False' END FROM (SELECT has_parental_controls AS v, count(*) AS n FROM t WHERE NOT (has_parental_controls IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (has_parental_controls IS NULL) GROUP BY has_parental_controls)), 0) AS top_frequency
UNION ALL
SELECT 16 AS pos, 'weekly_data_gb' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT weekly_data_gb AS v, count(*) AS n FROM t WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (weekly_data_gb IS NULL OR isnan(weekly_data_gb)) GROUP BY weekly_data_gb)), 0) AS top_frequency
UNION ALL
SELECT 17 AS pos, 'survey_date' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT survey_date AS v, count(*) AS n FROM t WHERE NOT (survey_date IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (survey_date IS NULL) GROUP BY survey_date)), 0) AS top_frequency
UNION ALL
SELECT 18 AS pos, 'addicted_label' AS "column", (SELECT CAST(v AS VARCHAR) FROM (SELECT addicted_label AS v, count(*) AS n FROM t WHERE NOT (addicted_label IS NULL) GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS top_value, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM t WHERE NOT (addicted_label IS NULL) GROUP BY addicted_label)), 0) AS top_frequency
) ORDER BY pos
