"""Number words: each region's names for numbers, merged from flat and nested JSON."""
