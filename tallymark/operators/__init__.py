"""Generic DataFrame transformations, parameterized by keys, measures and limits."""
