"""Schema discovery and drift detection for landed documents."""
