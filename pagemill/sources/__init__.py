"""Readers and writers: table scans, page snapshots, image files and sinks."""
