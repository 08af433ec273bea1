"""Column expressions: calendars, series names, time parsing and distances."""
