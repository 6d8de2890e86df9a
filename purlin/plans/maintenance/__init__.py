"""Keep stored tables up to date as documents are added, updated and deleted."""
