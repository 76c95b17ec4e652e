"""Readers: the landing-zone tables and the watched folders of a live stream."""
