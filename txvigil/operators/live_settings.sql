-- Live value of each profile setting (latest line), credentials masked.
SELECT profile_id, setting_key,
       CASE WHEN lower(setting_key) LIKE '%password%' THEN '****'
            ELSE arg_max(setting_value, line_no) END AS setting_value,
       count(*) AS n_lines
FROM monitor_settings
GROUP BY profile_id, setting_key
