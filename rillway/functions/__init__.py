"""Value-level functions for money, time, text and the Avro binary encoding."""
