"""functions of the wayfarer package."""
