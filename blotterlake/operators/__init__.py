"""Generic DataFrame operators that are independent of the occurrence data model and robust to key skew."""
