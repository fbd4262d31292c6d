"""Data sources and storage: folders, tables and the metadata service."""
