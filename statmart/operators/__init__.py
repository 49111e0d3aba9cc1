"""Generic DataFrame -> DataFrame operators. They take column names and know no sport."""
