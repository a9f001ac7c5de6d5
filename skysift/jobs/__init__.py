"""Batch job entry points. Each job reads its input, processes it and writes its output."""
