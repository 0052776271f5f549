"""Jobs that export the catalog as numbered CSV files."""
