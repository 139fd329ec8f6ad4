"""Table readers, the landing-area CSV parser and sinks."""
