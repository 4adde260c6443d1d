"""End-to-end plans: processing documents into records, and learned models."""
