"""Raw feed schemas and readers, catalog publishing, loads, exports and ad hoc SQL."""
