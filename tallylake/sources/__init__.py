"""Readers and writers for input tables, file formats, folders, SQLite files, source URLs and upserted tables."""
