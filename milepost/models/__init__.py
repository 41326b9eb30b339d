"""Jobs that train models on past terms to support planning for future terms."""
