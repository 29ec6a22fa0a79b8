"""Generic DataFrame operators, independent of the issue tracker's tables."""
