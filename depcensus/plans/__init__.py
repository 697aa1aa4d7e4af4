"""End-to-end batch jobs: each reads its input, applies operators and writes its outputs."""
