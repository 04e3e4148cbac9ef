"""DataFrame operators of the transit model (staging, dimensions, facts, marts, checks)."""
