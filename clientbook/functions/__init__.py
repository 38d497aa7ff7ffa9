"""Column expressions that parse, normalize and format report cells."""
