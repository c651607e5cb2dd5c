"""Taxi trips: the month-partitioned lake, its bronze, silver and gold layers, and downstream reports and models."""
