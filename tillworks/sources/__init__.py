"""Data sources and sinks: topics, brokers, document folders and stored tables."""
