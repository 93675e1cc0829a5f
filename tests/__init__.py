"""Tests for the reelmill library."""
