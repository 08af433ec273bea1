"""Landed inputs (with declared schemas) and the versioned table store."""
