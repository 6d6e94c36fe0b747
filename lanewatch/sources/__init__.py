"""Inputs: message topics (Kafka or parquet topic folders) and CSV trace exports."""
