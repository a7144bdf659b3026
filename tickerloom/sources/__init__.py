"""Readers and writers: input tables, the message topic, the listing, the quote service and the store."""
