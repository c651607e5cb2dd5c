"""Streaming utilities that keep results correct across restarts, failures and late-arriving data."""
