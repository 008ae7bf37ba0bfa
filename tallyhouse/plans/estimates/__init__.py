"""Sample- and sketch-based estimates with known error bounds."""
