"""Input tables: declared schemas, validation and loading."""
