"""Pure DataFrame transformations, independent of file paths, topics and databases."""
