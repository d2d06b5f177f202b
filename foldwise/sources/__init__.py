"""Readers with explicit schemas and writers that replace their output atomically."""
