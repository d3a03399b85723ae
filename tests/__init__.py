"""Tests for the wardmill library."""
