"""Writers for the warehouse table, CSV bundles, JSON lines and fan-out."""
