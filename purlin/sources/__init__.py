"""Readers and writers for landing folders, staging areas, CSV tables and change log tables."""
