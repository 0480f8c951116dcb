"""Readers: files in every supported format, image folders, JDBC, declared schemas."""
