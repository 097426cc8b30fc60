"""Readers, writers, the wire format and the event transport."""
