"""Credit features derived from applications and credit history tables."""
