"""End-to-end jobs over the raw tables: build, serve, report and model."""
