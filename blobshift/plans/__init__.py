"""Jobs: each reads the service's tables from a folder and runs one report or transfer."""
