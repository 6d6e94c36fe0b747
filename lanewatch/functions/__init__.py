"""Column-level building blocks: payload decoding, CSV cell typing, JSON encoding and windows."""
