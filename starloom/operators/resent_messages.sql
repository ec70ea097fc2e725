-- Message texts found at two or more topic positions, with the first position in arrival order.
WITH positions AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_timestamp, msg_value
  FROM sale_messages WHERE msg_value IS NOT NULL
),
ranked AS (
  SELECT msg_partition, msg_offset, msg_value,
         row_number() OVER (PARTITION BY msg_value ORDER BY msg_timestamp, msg_partition, msg_offset) AS rn,
         count(*) OVER (PARTITION BY msg_value) AS copies
  FROM positions
)
SELECT msg_partition AS first_partition, msg_offset AS first_offset, copies
FROM ranked WHERE rn = 1 AND copies >= 2
