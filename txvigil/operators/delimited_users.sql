-- id,name,age lines split at every comma; valid when the first and third
-- fields are 32-bit integers after trimming spaces.
WITH p AS (
  SELECT line_id, string_split(line, ',') AS f FROM user_lines
), v AS (
  SELECT line_id, f,
         CASE WHEN trim(f[1], ' ') SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(trim(f[1], ' ') AS INTEGER) END AS id_v,
         CASE WHEN len(f) >= 3 AND trim(f[3], ' ') SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END AS age_v
  FROM p
)
SELECT line_id,
       CASE WHEN len(f) >= 3 AND id_v IS NOT NULL AND age_v IS NOT NULL THEN id_v END AS id,
       CASE WHEN len(f) >= 3 AND id_v IS NOT NULL AND age_v IS NOT NULL THEN f[2] END AS name,
       CASE WHEN len(f) >= 3 AND id_v IS NOT NULL AND age_v IS NOT NULL THEN age_v END AS age,
       coalesce(len(f) >= 3 AND id_v IS NOT NULL AND age_v IS NOT NULL, false) AS valid
FROM v
