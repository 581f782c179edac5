"""Analyses that combine income, population, prices and geography."""
