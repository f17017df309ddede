"""sources of the wayfarer package."""
