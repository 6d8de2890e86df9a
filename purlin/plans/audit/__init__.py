"""Audit checks that reconcile files and rows, and validate declared table keys."""
