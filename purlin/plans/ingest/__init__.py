"""Ingestion jobs that stage landed files, then build and publish the eight output tables."""
