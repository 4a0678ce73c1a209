"""Generic DataFrame operators, independent of any document model."""
