"""Sinks: writing ranges of bytes to files and objects, publishing, verifying."""
