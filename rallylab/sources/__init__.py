"""Readers, parsers and writers for the logs and for the tables that jobs maintain."""
