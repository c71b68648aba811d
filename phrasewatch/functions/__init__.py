"""Column expressions: text, time, JSON payloads, scores and ids."""
