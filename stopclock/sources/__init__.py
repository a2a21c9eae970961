"""Readers, decoders and stored tables."""
