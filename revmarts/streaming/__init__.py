"""Structured Streaming jobs over the payments feed and the CRM change log."""
