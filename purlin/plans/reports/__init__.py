"""Detail tables with lineage, planning metrics and approximate data profiles."""
