"""Structured Streaming versions of staging, quarantine, latest versions and billing."""
