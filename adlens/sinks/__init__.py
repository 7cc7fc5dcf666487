"""Writers for reports, ingested events, cell caches and profile stores."""
