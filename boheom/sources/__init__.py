"""Sources and sinks: landed tables, the paged API and the versioned warehouse."""
