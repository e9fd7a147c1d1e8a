"""Layer operators: Bronze, profiling, quality, Silver, relationships, Gold."""
