"""Column functions: brand dictionary, batching, decoding, text."""
