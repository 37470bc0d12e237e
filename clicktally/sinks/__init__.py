"""Writers: keyed serving tables and topics."""
