"""Sources: the message topic (Kafka or a folder standing for one) and the CSV drop folder."""
