"""Readers: stored tables, topic streams (Kafka or file-backed), the JSON lake, ranged upstream reads."""
