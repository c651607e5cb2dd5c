"""Yearly inflation per country: CSV import, staging and warehouse layers, and derived time series."""
