"""Jobs: each reads the feeds under a base folder and runs one operator of the library."""
