-- One live registration per message key: spaces removed from codes, key
-- parts and topics; the highest ordinal wins.
WITH cleaned AS (
  SELECT replace(host, ' ', '') AS host, replace(spv, ' ', '') AS spv, replace(intf, ' ', '') AS intf,
         ordinal, system_name, replace(system_code, ' ', '') AS system_code, replace(topic, ' ', '') AS topic
  FROM system_registry
)
SELECT host, spv, intf, ordinal, system_name, system_code, topic
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY host, spv, intf ORDER BY ordinal DESC) = 1
