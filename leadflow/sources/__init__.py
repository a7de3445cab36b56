"""Readers: project tables, the export and sheet files, the warehouse."""
