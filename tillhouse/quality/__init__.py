"""Data quality reports on issues in the raw exports and how cleaning handled them."""
