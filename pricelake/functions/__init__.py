"""Column expressions: value parsers, JSON access and calendar arithmetic."""
