"""Jobs of the loader: storage, batch and CSV loads, checks and reports."""
