"""Operators for finished drawings: edge rows, map tiles, audits and quality metrics."""
