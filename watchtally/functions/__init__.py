"""Column expressions that parse malformed strings without raising, regardless of session configuration."""
