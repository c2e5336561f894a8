"""Column functions: text cleaning, tokenising and the document parsers."""
