"""Column expressions for shapes, regions, seasons and classes."""
