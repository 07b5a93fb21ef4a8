"""Readers and writers for input tables, versioned output tables, zipped shapefiles and binary geometry."""
