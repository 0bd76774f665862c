"""Column expressions: parsing of delivered text, music theory, text and time helpers."""
