"""Writers for reports and stored tables. Previous results are superseded but never deleted."""
