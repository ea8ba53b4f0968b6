-- One published record per source reference: earliest broker time, ties to
-- the least output position; with the number of copies.
SELECT source_ref, out_topic, out_partition, out_offset, broker_ts, value, n_copies
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY source_ref ORDER BY broker_ts, out_topic, out_partition, out_offset) AS rn,
         count(*) OVER (PARTITION BY source_ref) AS n_copies
  FROM report_feed
)
WHERE rn = 1
