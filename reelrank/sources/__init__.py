"""Readers: project tables, CSV and text exports, list files and streams."""
