-- Per input topic partition: rows, distinct records, records landed more
-- than once, and records whose text also appears under another identity.
WITH ids AS (
  SELECT src_topic, src_partition, src_offset, count(*) AS n_copies, any_value(value) AS value
  FROM metric_records
  GROUP BY src_topic, src_partition, src_offset
), shared AS (
  SELECT value FROM ids GROUP BY value HAVING count(*) >= 2
)
SELECT src_topic, src_partition,
       sum(n_copies) AS n_rows,
       count(*) AS n_records,
       count(*) FILTER (WHERE n_copies > 1) AS n_redelivered,
       count(*) FILTER (WHERE value IN (SELECT value FROM shared)) AS n_resent,
       min(src_offset) AS min_offset,
       max(src_offset) AS max_offset
FROM ids
GROUP BY src_topic, src_partition
