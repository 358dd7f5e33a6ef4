"""Sales volume, revenue and freight cost analytics."""
