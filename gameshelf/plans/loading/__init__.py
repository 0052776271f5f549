"""Jobs that validate snapshots, load them into the catalog and keep it up to date."""
