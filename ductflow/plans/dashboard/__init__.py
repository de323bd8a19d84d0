"""Standard dashboard queries."""
