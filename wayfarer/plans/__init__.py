"""plans of the wayfarer package."""
