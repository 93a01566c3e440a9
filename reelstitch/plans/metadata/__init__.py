"""Jobs that process the metadata export and its incremental updates."""
