"""Column functions: text normalisation, parsers, hashes and identifiers."""
