"""Test support: synthetic data, pure Python reference implementations, and row comparison helpers."""
