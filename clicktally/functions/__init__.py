"""Column expressions: CSV line parsing, the JSON codec, action counters."""
