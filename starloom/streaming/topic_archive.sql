-- Each topic position once, with its UTC arrival date.
SELECT DISTINCT msg_partition, msg_offset, msg_timestamp, msg_value,
       CAST(timezone('UTC', msg_timestamp) AS DATE) AS arrival_date
FROM sale_messages
