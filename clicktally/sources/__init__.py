"""Readers: the CSV click log, topic messages (batch and stream), catalogs."""
