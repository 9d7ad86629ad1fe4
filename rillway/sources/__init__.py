"""Record log readers with declared schemas, and retry-safe output writers."""
