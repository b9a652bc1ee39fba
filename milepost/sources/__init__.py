"""Storage I/O for input tables, the text feed, CSV reports and output tables."""
