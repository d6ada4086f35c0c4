"""Archive web pages and extract their text."""
