"""Sources: the project's tables with declared schemas, files and byte ranges."""
