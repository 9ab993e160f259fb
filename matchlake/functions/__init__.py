"""Schemas, constants and column expressions shared by every job."""
