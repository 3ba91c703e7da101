"""Generic relational building blocks."""
