-- Every topic row as read from the earliest record, without the key.
SELECT msg_partition, msg_offset, msg_timestamp, msg_value FROM sale_messages
