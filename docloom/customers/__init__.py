"""Customer documents and the ten relational tables they are loaded into."""
