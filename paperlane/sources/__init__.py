"""Sources: table reads with explicit schemas, the document stage and uploads."""
