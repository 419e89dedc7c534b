"""Utilities for creating, modifying, inspecting and tuning Spark catalog tables."""
