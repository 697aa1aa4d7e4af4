"""Reports on library usage, adoption, versions and co-occurrence."""
