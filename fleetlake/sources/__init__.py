"""Readers and writers: landing files, versioned tables, sinks and inventories."""
