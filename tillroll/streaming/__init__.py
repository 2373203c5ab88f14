"""Reports kept current while order lines keep arriving."""
