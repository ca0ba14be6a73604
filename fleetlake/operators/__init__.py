"""DataFrame -> DataFrame operators; no I/O happens here."""
