"""Column-expression helpers: JSON properties, geometry, tiles, text, time."""
