"""Column expressions for value codecs, message framing, dates, numbers and keys."""
