"""Writers for reports and exported datasets."""
