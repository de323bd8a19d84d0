"""Input readers with explicit schemas, and idempotent storage for job results."""
