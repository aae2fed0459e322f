"""I/O for configuration, tables, directories, small files, CSV lines and stored rules."""
