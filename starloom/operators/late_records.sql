-- Records whose timestamp is behind the latest timestamp at a lower offset of the same partition.
WITH positions AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_timestamp FROM sale_messages
),
scanned AS (
  SELECT msg_partition, msg_offset, msg_timestamp,
         max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM positions
)
SELECT msg_partition, msg_offset, msg_timestamp,
       (epoch_us(prior_max) - epoch_us(msg_timestamp)) / 1000000.0 AS lateness_seconds
FROM scanned WHERE msg_timestamp < prior_max
