"""Sources: reading tables and decoding the files devices upload."""
