"""Column expressions: cell encodings, row keys, UTC time text, index names, tokens."""
