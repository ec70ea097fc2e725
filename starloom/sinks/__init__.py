"""Sinks: the message topic (Kafka or a folder standing for one), Parquet star folders and JDBC databases."""
