"""Teacher and student models, and utilities to save and load them."""
