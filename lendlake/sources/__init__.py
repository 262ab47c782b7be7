"""Table readers, the versioned table store and the CSV extract parser."""
