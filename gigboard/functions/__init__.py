"""Column expressions for titles, times, dates, CSV and HTML. All are native and none raises on bad input."""
