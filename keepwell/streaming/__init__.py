"""Structured Streaming forms of the repeating jobs. Each agrees with its batch
form and survives a stop and restart through its checkpoint."""
