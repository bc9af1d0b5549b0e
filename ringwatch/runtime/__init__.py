"""Runtime utilities shared by all jobs: session setup, size limits, scratch storage and parallel execution."""
