"""Jobs that process the scraped encyclopedia pages."""
