"""Data sources: archived tables, text feeds, user-supplied lists and live nodes."""
