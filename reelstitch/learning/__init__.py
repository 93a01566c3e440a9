"""Models that predict catalogue data still missing after cleaning and reconciliation."""
