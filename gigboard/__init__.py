"""Gigboard uses Spark to turn archived club calendars into one normalized schedule per city."""

__version__ = "0.1.0"
