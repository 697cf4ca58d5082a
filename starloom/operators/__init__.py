"""DataFrame operators of the loader: numbering, staging, merges and scans."""
