"""Tests for the library. All names, commits and file contents are synthetic."""
