"""Models that score pay-ins, classify merchants and forecast volume."""
