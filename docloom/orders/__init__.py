"""Orders with nested line items: a second document model for the declarative loader."""
