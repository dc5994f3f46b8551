"""Readers and writers for publisher files, manifests, the download log and the lake."""
