"""Writers for full tables, streaming micro-batches and topics."""
