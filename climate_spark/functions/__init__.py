"""Column expressions: exact rounding, calendar keys and labels, text parsing, array packing."""
