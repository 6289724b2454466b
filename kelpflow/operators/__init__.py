"""Keyed, ordered and approximate operators built from DataFrame primitives."""
