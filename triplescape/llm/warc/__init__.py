"""Zstandard WARC (`.warc.zst`) support. `archives` contains the Spark jobs; the other modules handle the binary format."""
