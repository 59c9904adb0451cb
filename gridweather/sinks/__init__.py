"""Writers for published outputs and persistent target tables."""
