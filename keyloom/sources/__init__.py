"""Readers and writers: project tables, files, staged exports, geometry text and graph files."""
