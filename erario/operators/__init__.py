"""Generic DataFrame operators. They take column names as arguments, so they work with any table."""
