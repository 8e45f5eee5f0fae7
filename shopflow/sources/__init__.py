"""Readers and writers for the shop's tables, files and streams."""
