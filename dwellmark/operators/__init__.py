"""DataFrame operators parameterized by column name, so they can be reused on tables other than home sales."""
