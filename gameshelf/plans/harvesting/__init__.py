"""Jobs that fetch API responses, build snapshots from them and report on harvest runs."""
