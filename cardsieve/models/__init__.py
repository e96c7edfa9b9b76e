"""Challenger models for the fixed fraud rule."""
