"""Build download manifests from the landed menus and catalogues, and identify missing downloads."""
