"""sinks of the wayfarer package."""
