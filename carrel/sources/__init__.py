"""Reading tables with their declared schemas and writing results."""
