"""Reading input tables and publishing output tables."""
