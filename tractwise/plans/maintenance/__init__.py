"""Jobs that update stored tables with revised values and new editions."""
