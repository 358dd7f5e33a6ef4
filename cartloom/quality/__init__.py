"""Data quality checks for records that the marts would silently drop, set to null or duplicate."""
