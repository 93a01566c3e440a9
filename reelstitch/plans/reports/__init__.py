"""Reports on the finished catalogue."""
