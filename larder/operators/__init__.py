"""Generic DataFrame operators, independent of the review and product schemas."""
