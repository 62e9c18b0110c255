"""Readers for the landed inputs and writers for the published outputs."""
