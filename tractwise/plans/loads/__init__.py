"""Parse raw files and responses into typed tables."""
