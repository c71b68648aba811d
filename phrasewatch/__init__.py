"""Find the recurring phrases ("patterns") in a log stream, match lines against them and chart the counts."""

__version__ = "0.1.0"
