"""Conversion of lines declared year-to-date into monthly amounts."""
