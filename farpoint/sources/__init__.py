"""Readers and writers: connection CSV lines and files, run reports, JSON and table sinks."""
