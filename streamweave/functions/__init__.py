"""Column functions: payload decoding, routing, parsing, encoding and contact rules."""
