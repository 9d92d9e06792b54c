"""I/O for input tables, CSV extracts, versioned outputs and the shared workspace."""
