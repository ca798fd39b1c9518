"""Table-level jobs over request bodies, event files and topic dumps."""
