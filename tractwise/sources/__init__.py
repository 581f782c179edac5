"""Readers for raw tables, files, JSON responses and web pages, and writers for output tables."""
