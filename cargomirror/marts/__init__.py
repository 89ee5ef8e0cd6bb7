"""Data marts: persisted reporting tables that are rebuilt from the source."""
