"""operators of the wayfarer package."""
