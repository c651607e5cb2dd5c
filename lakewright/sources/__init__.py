"""Readers for tables, CSV files, Kafka topics and object listings."""
